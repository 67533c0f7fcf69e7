"""Verify a backup against its source table without restoring it."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from rowferry.functions.coercion import DEFAULT_DATE_OPTIONS, DateReading
from rowferry.functions.rows import hash_columns
from rowferry.functions.sql_text import quoted
from rowferry.operators.decoding import decode_records
from rowferry.runtime.files import Location
from rowferry.runtime.frames import exprs
from rowferry.runtime.scratch import ScratchDir
from rowferry.sources.csv_reader import read_records
from rowferry.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VerifyReport:
    """Result of comparing a backup with its source table.

    Attributes:
        refusal: The reason a file's header does not match the table schema, if any.
        findings: The key columns, ``line_no``, ``finding``, ``source_rows`` and ``backup_rows``.
            Key-level findings are ``missing`` (source only), ``extra`` (backup only), ``changed``
            (some row is on one side only) and ``miscounted`` (duplicate counts differ).
            Record-level findings are ``malformed`` and ``bad_value``.
    """

    source_rows: int
    backup_rows: int
    rejected_records: int
    refusal: str | None
    is_faithful: bool
    findings: DataFrame = field(repr=False)


def verify_backup(
    location: Location,
    source: Table,
    key: Sequence[str] | None = None,
    *,
    dates: DateReading = DEFAULT_DATE_OPTIONS,
) -> VerifyReport:
    """Compare the decoded backup files with the source rows, normalized as a backup would be.

    Each side is read once. Rows are reduced to their key and a 128-bit hash, then pre-aggregated
    before the shuffle, so wide rows and hot keys add little cost.

    Args:
        key: Columns to group findings by, treating null as a value. Defaults to the primary key.
    """
    source_df = source.read()
    spark = source.endpoint.spark
    key_names = source.rules.primary_key if key is None else key
    key_columns = [quoted(column.name) for column in source.columns_named(key_names)]
    hash_exprs = [
        f"{hash_columns(source.schema, seed)} AS _hash_{seed}" for seed in (1, 2)
    ]
    with ScratchDir.temporary(spark) as scratch:
        records = read_records(spark, [location], scratch=scratch)
        metadata_expr = "struct(line_no, verdict, refusal) AS _record"
        backup_df = scratch.pin(
            decode_records(records, source.schema, dates=dates)
            .selectExpr(metadata_expr, "row.*")
            .selectExpr("_record", *key_columns, *hash_exprs)
        )
        expected_df = source_df.selectExpr(
            *map(_backup_value_expr, source.schema)
        ).selectExpr(*key_columns, *hash_exprs)
        accepted_df = backup_df.filter("_record.verdict = 'accepted'").drop("_record")
        is_rejected = "_record.verdict IN ('malformed', 'bad_value')"
        rejected_df = backup_df.filter(is_rejected).selectExpr(
            "_record.line_no", "_record.verdict AS finding"
        )
        findings = ScratchDir.lasting(spark).pin(
            _find_differing_keys(expected_df, accepted_df, key_columns)
            .unionByName(rejected_df, allowMissingColumns=True)
            .select(*key_columns, "line_no", "finding", "source_rows", "backup_rows")
        )
        backup_count, rejected_count, header_error = backup_df.selectExpr(
            "count_if(_record.verdict = 'accepted')",
            f"count_if({is_rejected})",
            "min(_record.refusal)",
        ).first()
    matches_source = header_error is None and findings.isEmpty()
    report = VerifyReport(
        source_df.count(),
        backup_count,
        rejected_count,
        header_error,
        matches_source,
        findings,
    )
    log.info("%s", report)
    return report


def _backup_value_expr(column: StructField) -> str:
    """Return SQL mimicking a backup round trip: empty to null, timestamps truncated to seconds."""
    name = quoted(column.name)
    if isinstance(column.dataType, (StringType, BinaryType)):
        return f"IF(octet_length({name}) = 0, NULL, {name}) AS {name}"
    if isinstance(column.dataType, (TimestampType, TimestampNTZType)):
        return f"{name} - make_dt_interval(0, 0, 0, extract(SECOND FROM {name}) % 1) AS {name}"
    return name


def _find_differing_keys(
    source_df: DataFrame, backup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    combined_df = source_df.selectExpr("*", "true AS _is_source").union(
        backup_df.selectExpr("*", "false")
    )
    finding_expr = """CASE WHEN backup_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'extra'
                      WHEN _one_sided THEN 'changed' ELSE 'miscounted' END AS finding"""
    return (
        combined_df.groupBy(*key, "_hash_1", "_hash_2")
        .agg(
            *exprs(
                "count_if(_is_source) AS _source", "count_if(NOT _is_source) AS _backup"
            )
        )
        .groupBy(*key)
        .agg(
            *exprs(
                "sum(_source) AS source_rows",
                "sum(_backup) AS backup_rows",
                "bool_or(_source != _backup) AS _differs",
                "bool_or(least(_source, _backup) = 0) AS _one_sided",
            )
        )
        .filter("_differs")
        .selectExpr(*key, finding_expr, "source_rows", "backup_rows")
    )
