"""Detect and repair the drift that an insert-only sync leaves between source and replica.

All comparisons are null-safe, match strings exactly and use microsecond timestamp precision.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.errors import ConfigurationError
from rowferry.functions.rows import to_comparison_key, hash_columns
from rowferry.functions.sql_text import all_of, any_null, literal, quoted
from rowferry.runtime.balance import TASK_GROUP_EXPR
from rowferry.runtime.frames import RowCountObserver, exprs
from rowferry.runtime.scratch import ScratchDir
from rowferry.sources.table import Table

log = logging.getLogger(__name__)

# 2^17 HyperLogLog buckets give a standard error of 0.3%.
_SKETCH_BITS = 17


@dataclass(frozen=True)
class UpsertReport:
    """Result of an upsert.

    ``outcomes`` holds the key and ``outcome`` of each differing row: ``inserted``, ``updated``,
    or ``kept`` if the row exists only in the target.
    """

    inserted_rows: int
    updated_rows: int
    outcomes: DataFrame


def diff_by_key(
    source: DataFrame, target: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return each unique key that is ``missing``, ``extra`` or ``changed`` in the target."""
    return _find_row_differences(source, target, key_columns).select(
        *map(quoted, key_columns),
        *exprs("_difference AS difference", "_changed AS changed_columns"),
    )


def diff_keyless(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return each distinct row whose occurrence count differs between source and target."""
    return (
        _union_with_source_flag(source, target)
        .groupBy(*map(quoted, source.columns))
        .agg(*exprs(*_ROW_COUNT_EXPRS))
        .filter("source_rows <> target_rows")
        .selectExpr(
            "*",
            """CASE WHEN target_rows = 0 THEN 'missing'
                    WHEN source_rows = 0 THEN 'extra'
                    WHEN target_rows < source_rows THEN 'too_few'
                    ELSE 'too_many' END AS difference""",
        )
    )


def compute_control_totals(
    source: DataFrame,
    target: DataFrame,
    group_by: Mapping[str, str],
    amount_column: str,
) -> DataFrame:
    """Compare row counts, amount totals and checksums of source and target per group.

    Only one small row per group and task is shuffled. See ``_checksum_match_expr`` for the
    checksum comparison.

    Args:
        group_by: Maps the name of each grouping column to its SQL expression.
    """
    total_exprs = (
        f"coalesce(sum({quoted(amount_column)}) FILTER (WHERE {condition}), 0) AS {quoted(f'{side}_{amount_column}')}"
        for side, condition in (("source", "_in_source"), ("target", "NOT _in_source"))
    )
    return (
        _union_with_source_flag(source, target)
        .groupBy(
            *exprs(*(f"{expr} AS {quoted(name)}" for name, expr in group_by.items()))
        )
        .agg(
            *exprs(
                *_ROW_COUNT_EXPRS,
                *total_exprs,
                f"{_checksum_match_expr(source)} AS same_rows",
            )
        )
    )


def find_differing_ranges(
    source: DataFrame,
    target: DataFrame,
    id_column: str,
    *,
    levels: int = 5,
    fan_out: int = 16,
) -> DataFrame:
    """Return the id ranges that differ, at widths from ``fan_out ** levels`` down to ``fan_out``.

    A range differs if and only if one of its leaf ranges does. The tables are therefore scanned
    once to compare the leaf ranges, and every wider level is rolled up from those results.
    """
    quoted_id = quoted(id_column)
    widths = ", ".join(f"{fan_out ** (levels - level)}L" for level in range(levels))
    return (
        _union_with_source_flag(source, target)
        .groupBy(F.expr(f"{quoted_id} - pmod({quoted_id}, {fan_out}) AS first_id"))
        .agg(*exprs(*_ROW_COUNT_EXPRS, f"{_checksum_match_expr(source)} AS same_rows"))
        .selectExpr("*", f"posexplode(array({widths})) AS (level, range_width)")
        .groupBy(
            *exprs(
                "level + 1 AS round_no",
                "first_id - pmod(first_id, range_width) AS range_start",
                "range_width",
            )
        )
        .agg(
            *exprs(
                "sum(source_rows) AS source_rows",
                "sum(target_rows) AS target_rows",
                "bool_and(same_rows) AS same_rows",
            )
        )
        .filter("NOT same_rows")
        .drop("same_rows")
    )


def estimate_missing_keys(
    source: DataFrame, target: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Estimate the distinct keys on each side and the number missing from the target.

    Uses HyperLogLog sketches to avoid shuffling keys. The missing count is the cardinality of the
    union minus that of the target, so target-only keys do not offset it.
    """
    source, target = (
        df.selectExpr(*map(quoted, key_columns)) for df in (source, target)
    )
    hash_expr = f"IF({any_null(key_columns)}, NULL, {hash_columns(source.schema)})"

    def distinct_count_expr(condition: str) -> str:
        return f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE {condition}))"

    return (
        _union_with_source_flag(source, target)
        .groupBy(*exprs("_in_source", TASK_GROUP_EXPR))
        .agg(
            *exprs(
                *_ROW_COUNT_EXPRS,
                f"hll_sketch_agg({hash_expr}, {_SKETCH_BITS}) AS sketch",
            )
        )
        .selectExpr(
            "coalesce(sum(source_rows), 0) AS source_rows",
            "coalesce(sum(target_rows), 0) AS target_rows",
            f"{distinct_count_expr('_in_source')} AS source_keys",
            f"{distinct_count_expr('NOT _in_source')} AS target_keys",
            f"{distinct_count_expr('true')} AS all_keys",
        )
        .selectExpr(
            "*",
            "least(greatest(all_keys - target_keys, 0), source_keys) AS missing_keys",
        )
        .drop("all_keys")
    )


def orphans(
    children: DataFrame,
    parents: DataFrame,
    source_parents: DataFrame,
    *,
    child_key: str,
    parent_key: str,
    time_column: str,
) -> DataFrame:
    """Return each foreign key in the replica's child table that has no matching parent row.

    The result includes the ``child_rows`` count, their ``latest`` timestamp, and ``fixed_by_sync``,
    which is true if the parent exists in the source. Child rows are aggregated before joining, so
    a heavily skewed key contributes only one row.
    """

    def get_parent_keys(df: DataFrame) -> DataFrame:
        return df.selectExpr(f"{quoted(parent_key)} AS {quoted(child_key)}").distinct()

    return (
        children.filter(f"{quoted(child_key)} IS NOT NULL")
        .groupBy(child_key)
        .agg(*exprs("count(*) AS child_rows", f"max({quoted(time_column)}) AS latest"))
        .join(get_parent_keys(parents), child_key, "left_anti")
        .join(
            get_parent_keys(source_parents).selectExpr("*", "true AS fixed_by_sync"),
            child_key,
            "left",
        )
        .fillna({"fixed_by_sync": False})
    )


def upsert(source: DataFrame, table: Table) -> UpsertReport:
    """Insert missing rows and update changed rows in a single commit. No rows are deleted."""
    primary_key = table.rules.primary_key
    if not primary_key:
        raise ConfigurationError(f"{table.name} needs a primary key to be updated")
    observer = RowCountObserver(
        _find_row_differences(source, table.read(), primary_key),
        inserted="_difference = 'missing'",
        updated="_difference = 'changed'",
    )
    diff_df = ScratchDir.lasting(source.sparkSession).pin(observer.rows)
    upsert_df = diff_df.filter("_difference <> 'extra'").drop("_difference", "_changed")
    if observer["updated"]:
        table.replace_matching(upsert_df, primary_key)
    elif observer["inserted"]:
        table.append(upsert_df)
    log.info(
        "%s: %d rows inserted, %d updated",
        table.name,
        observer["inserted"],
        observer["updated"],
    )
    outcome_expr = "decode(_difference, 'missing', 'inserted', 'changed', 'updated', 'kept') AS outcome"
    outcomes_df = diff_df.selectExpr(*map(quoted, primary_key), outcome_expr)
    return UpsertReport(observer["inserted"], observer["updated"], outcomes_df)


_ROW_COUNT_EXPRS = (
    "count_if(_in_source) AS source_rows",
    "count_if(NOT _in_source) AS target_rows",
)


def _union_with_source_flag(source: DataFrame, target: DataFrame) -> DataFrame:
    columns = [quoted(name) for name in source.columns]
    return source.selectExpr(*columns, "true AS _in_source").union(
        target.selectExpr(*columns, "false AS _in_source")
    )


def _checksum_match_expr(source: DataFrame) -> str:
    """Build an aggregate expression that checks whether both sides hold the same multiset of rows.

    Apply it to the output of ``_union_with_source_flag``. Row hashes are added for the source and
    subtracted for the target. Unlike XOR, a sum detects an even number of extra duplicates. The
    sums of two 64-bit hashes must both be zero, which protects against accidental collisions but
    not adversarial ones.
    """
    hashes = (
        f"CAST({hash_columns(source.schema, seed)} AS DECIMAL(28, 0))"
        for seed in (1, 2)
    )
    return all_of(
        f"sum(IF(_in_source, {row_hash}, -{row_hash})) = 0" for row_hash in hashes
    )


def _find_row_differences(
    source: DataFrame, target: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the source values of each differing key, plus ``_difference`` and ``_changed``."""
    non_key_fields = [field for field in source.schema if field.name not in key_columns]
    target_value_exprs = (
        f"{quoted(field.name)} AS _stored_{i}" for i, field in enumerate(non_key_fields)
    )
    changed_name_exprs = (
        f"IF({to_comparison_key(quoted(field.name), field.dataType)} <=> "
        f"{to_comparison_key(f'_stored_{i}', field.dataType)}, NULL, {literal(field.name)})"
        for i, field in enumerate(non_key_fields)
    )
    key_not_null = f"NOT {any_null(key_columns)}"
    left_df = source.filter(key_not_null).selectExpr("*", "true AS _in_source")
    right_df = target.filter(key_not_null).selectExpr(
        *map(quoted, key_columns), *target_value_exprs, "true AS _in_target"
    )
    return (
        left_df.join(right_df, list(key_columns), "full")
        .selectExpr(
            *map(quoted, source.columns),
            """CASE WHEN _in_target IS NULL THEN 'missing'
                    WHEN _in_source IS NULL THEN 'extra'
                    ELSE 'changed' END AS _difference""",
            f"IF(_in_source AND _in_target, concat_ws(',', {', '.join(['NULL', *changed_name_exprs])}), "
            "NULL) AS _changed",
        )
        .filter("NOT _changed <=> ''")
    )
