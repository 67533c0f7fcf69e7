"""Validate primary key and unique constraints, and generate auto-increment IDs.

Every check is an aggregation, so rows with a hot key are combined map-side before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField

from rowferry.functions.rows import to_comparison_key
from rowferry.functions.sql_text import any_null, literal, quoted
from rowferry.functions.text import ascii_lower
from rowferry.operators.sync import missing_rows
from rowferry.runtime.frames import RowCountObserver, exprs
from rowferry.runtime.key_filter import apply_bloom_filter
from rowferry.runtime.numbering import add_row_numbers
from rowferry.sources.table import Table


def assign_ids(
    df: DataFrame, table: Table, id_column: str, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Prepend a column of consecutive IDs, starting after the table's current maximum."""
    return add_row_numbers(df, id_column, order_by, first=table.highest(id_column) + 1)


def find_key_violations(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return each key value that would violate a primary key constraint.

    ``problem`` is ``null_key``, ``repeated_row`` for harmless exact duplicates, or ``conflict``
    when different rows share the key.

    Keys are counted first, so full rows are shuffled and compared only for candidate violations.
    This scans ``df`` twice, so it must return the same rows both times.
    """
    value_exprs = (
        f"{to_comparison_key(quoted(field.name), field.dataType)} AS _value_{index}"
        for index, field in enumerate(df.schema)
        if field.name not in key_columns
    )
    return (
        _find_candidate_violations(df, key_columns)
        .groupBy(*exprs(*map(quoted, key_columns), *value_exprs))
        .agg(expr("count(*) AS _copies"))
        .groupBy(*map(quoted, key_columns))
        .agg(*exprs("sum(_copies) AS row_count", "count(*) AS distinct_rows"))
        .filter(_key_violation_predicate(key_columns))
        .selectExpr(
            "*",
            f"""CASE WHEN {any_null(key_columns)} THEN 'null_key'
                     WHEN distinct_rows = 1 THEN 'repeated_row'
                     ELSE 'conflict' END AS problem""",
        )
    )


def check_unique_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a one-row summary of whether a unique index can be created. Nulls never conflict."""
    key_exprs = (
        f"{_index_value_expr(df.schema[name])} AS {quoted(name)}" for name in columns
    )
    has_null = any_null(columns)
    return (
        df.groupBy(*exprs(*key_exprs))
        .agg(expr("count(*) AS _copies"))
        .selectExpr(
            "coalesce(sum(_copies), 0) AS row_count",
            f"coalesce(sum(_copies) FILTER (WHERE {has_null}), 0) AS null_key_rows",
            f"count_if(_copies > 1 AND NOT {has_null}) AS broken_keys",
            f"coalesce(sum(_copies - 1) FILTER (WHERE NOT {has_null}), 0) AS surplus_rows",
        )
        .selectExpr("*", "broken_keys = 0 AS can_create")
    )


def find_sync_conflicts(
    source_df: DataFrame,
    target_df: DataFrame,
    id_column: str,
    unique_columns: Sequence[str],
) -> DataFrame:
    """Return the values for which a sync's inserts would violate single-column unique indexes.

    Conflicts only among existing target rows are excluded, since the sync does not cause them.
    """
    stack_args = ", ".join(
        f"{literal(name)}, string({_index_value_expr(source_df.schema[name])})"
        for name in unique_columns
    )
    unpivot_expr = (
        f"stack({len(unique_columns)}, {stack_args}) AS (index_column, key_value)"
    )
    incoming_df = missing_rows(source_df, target_df, [id_column])
    return (
        incoming_df.selectExpr(unpivot_expr, f"{quoted(id_column)} AS incoming_id")
        .union(target_df.selectExpr(unpivot_expr, "NULL AS incoming_id"))
        .filter("key_value IS NOT NULL")
        .groupBy("index_column", "key_value")
        .agg(
            *exprs(
                "count_if(incoming_id IS NULL) AS target_rows",
                "count(incoming_id) AS incoming_rows",
                "min(incoming_id) AS first_incoming_id",
            )
        )
        .filter("incoming_rows > 0 AND target_rows + incoming_rows > 1")
    )


def _find_candidate_violations(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return all rows whose key is duplicated or contains a null, plus possible false positives."""
    counts_df = df.groupBy(*map(quoted, key_columns)).agg(expr("count(*) AS row_count"))
    observer = RowCountObserver(
        counts_df, keys="true", broken=_key_violation_predicate(key_columns)
    )
    candidates_df = apply_bloom_filter(
        df, observer.rows.filter(_key_violation_predicate(key_columns)), key_columns
    )
    # If most keys are invalid (e.g. a table loaded twice), the filter drops too few rows to help.
    return df if observer["broken"] > observer["keys"] / 2 else candidates_df


def _key_violation_predicate(key_columns: Sequence[str]) -> str:
    return f"row_count > 1 OR {any_null(key_columns)}"


def _index_value_expr(field: StructField) -> str:
    """Return an expression that normalizes a column for case-insensitive index comparison."""
    value = quoted(field.name)
    return ascii_lower(value) if isinstance(field.dataType, StringType) else value
