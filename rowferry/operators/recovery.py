"""Recover a table from many overlapping, partial backups.

Deduplication selects the latest record with an aggregation rather than a window function, so a key
that appears in many backups is partially aggregated in each task before the shuffle.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowferry.functions.csv_text import find_header_position
from rowferry.functions.sql_text import any_null, literal, quoted
from rowferry.operators.decoding import filter_accepted_records, decode_records
from rowferry.operators.restore import decoded_once, quarantine_rejects
from rowferry.operators.sync import missing_rows
from rowferry.runtime.frames import exprs
from rowferry.runtime.joins import join_lookup
from rowferry.runtime.scratch import ScratchDir
from rowferry.sources.csv_records import parse_archive_files
from rowferry.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MissingRowsReport:
    """Result of inserting missing rows.

    ``inserted`` holds each new row with its source ``file_id`` and ``line_no``.
    """

    inserted: DataFrame
    inserted_rows: int
    skipped_rows: int


def insert_missing_rows(
    records: DataFrame, table: Table, key_columns: Sequence[str], rejects: Table
) -> MissingRowsReport:
    """Insert one row per key missing from the table, using its last record by file and line."""
    with decoded_once(records, table) as decoded_df:
        quarantine_rejects(decoded_df, table, rejects)
        accepted_df = filter_accepted_records(decoded_df).select(
            "row.*", "file_id", "line_no"
        )
        latest_df = (
            missing_rows(accepted_df, table.read(), key_columns)
            .groupBy(*map(quoted, key_columns))
            .agg(expr("max_by(struct(*), struct(file_id, line_no)) AS _line"))
            .select("_line.*")
        )
        insert_df = ScratchDir.lasting(records.sparkSession).pin(latest_df)
        inserted_count = table.append(insert_df.drop("file_id", "line_no"))
        skipped_count = accepted_df.count() - inserted_count
    log.info(
        "Inserted %d rows into %s and skipped %d",
        inserted_count,
        table.name,
        skipped_count,
    )
    return MissingRowsReport(insert_df, inserted_count, skipped_count)


def rebuild_as_of(
    files: DataFrame,
    as_of: datetime,
    table: Table,
    key_columns: Sequence[str],
    rejects: Table,
) -> int:
    """Rebuild a table as of a point in time and return the number of rows written.

    For each key, a column takes its latest value, even if null, from the files whose header
    includes that column. A partial backup therefore overwrites only the columns it contains.

    Args:
        files: One row per backup file, with ``file_id``, ``written_at`` and ``content``.
    """
    files = files.filter(f"written_at <= {literal(as_of)}")
    latest_value_exprs = (
        f"max_by({quoted(name)}, IF({find_header_position('_header', name)} > 0, _age, NULL)) "
        f"AS {quoted(name)}"
        for name in table.schema.names
        if name not in key_columns
    )
    with decoded_once(parse_archive_files(files), table) as decoded_df:
        quarantine_rejects(decoded_df, table, rejects)
        rebuilt_df = (
            join_lookup(
                filter_accepted_records(decoded_df),
                files.select("file_id", "written_at"),
                ["file_id"],
            )
            .selectExpr(
                "row.*",
                "header AS _header",
                "struct(written_at, file_id, line_no) AS _age",
            )
            .filter(f"NOT {any_null(key_columns)}")
            .groupBy(*map(quoted, key_columns))
            .agg(*exprs(*latest_value_exprs))
        )
        written_count = table.append(rebuilt_df)
    log.info("Rebuilt %d rows of %s as of %s", written_count, table.name, as_of)
    return written_count


def backup_coverage(
    files: DataFrame, live_df: DataFrame, id_column: str, changed_at: str
) -> DataFrame:
    """Count the backups that can restore each live row and check whether the latest is stale.

    ``coverage`` is ``never`` if the row has no backup, ``stale`` if ``changed_at`` is later than
    its latest backup, and ``covered`` otherwise.
    """
    quoted_id = quoted(id_column)
    backup_stats_df = (
        filter_accepted_records(
            decode_records(parse_archive_files(files), live_df.schema)
        )
        .selectExpr("file_id", f"row.{quoted_id}")
        .distinct()
        .join(files.select("file_id", "written_at"), "file_id")
        .groupBy(quoted_id)
        .agg(*exprs("count(*) AS backup_count", "max(written_at) AS last_backup_at"))
    )
    return live_df.join(backup_stats_df, id_column, "left").selectExpr(
        quoted_id,
        "coalesce(backup_count, 0) AS backup_count",
        "last_backup_at",
        f"""CASE WHEN last_backup_at IS NULL THEN 'never'
                 WHEN {quoted(changed_at)} > last_backup_at THEN 'stale'
                 ELSE 'covered' END AS coverage""",
    )
