"""Data profiling to run before migrating a table. Each profile scans the table once."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from rowferry.errors import ConfigurationError
from rowferry.functions.dates import date_form, is_day_month_ambiguous
from rowferry.functions.rows import hash_columns
from rowferry.functions.sql_text import literal, quoted
from rowferry.runtime.balance import TASK_GROUP_EXPR
from rowferry.runtime.frames import exprs

# Limits of the default column types that many tools use when creating a table from a query.
DEFAULT_TEXT_WIDTH = 255
INT_RANGE = (-(2**31), 2**31 - 1)

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
_SKETCH_BITS = 14

# Bounds the rank error of each split point to 0.1% of the row count.
_QUANTILE_ACCURACY = 1000


def column_fit(rows: DataFrame) -> DataFrame:
    """For each text and integer column, the values that ``VARCHAR(255)`` or ``INT`` cannot hold."""

    def build_metrics(field: StructField) -> dict[str, str]:
        size_expr, target_type, (lower_bound, upper_bound) = (
            quoted(field.name),
            "INT",
            INT_RANGE,
        )
        if isinstance(field.dataType, StringType):
            size_expr = f"length({size_expr})"
            target_type = f"VARCHAR({DEFAULT_TEXT_WIDTH})"
            lower_bound, upper_bound = 0, DEFAULT_TEXT_WIDTH
        elif not isinstance(field.dataType, IntegralType):
            size_expr, target_type = "0", None
        return {
            "target_type": f"string({literal(target_type)})",
            "largest": f"bigint(max({size_expr}))",
            "unfit_values": f"count_if({size_expr} < {lower_bound} OR {size_expr} > {upper_bound})",
        }

    return _aggregate_per_column(rows, map(build_metrics, rows.schema)).filter(
        "target_type IS NOT NULL"
    )


def key_candidates(rows: DataFrame) -> DataFrame:
    """Return the row count, exact null count and approximate distinct count of each column."""

    def build_metrics(field: StructField) -> dict[str, str]:
        is_null = f"{quoted(field.name)} IS NULL"
        hash_expr = f"IF({is_null}, NULL, {hash_columns([field])})"
        return {
            "size": "count(*)",
            "nulls": f"count_if({is_null})",
            "sketch": f"hll_sketch_agg({hash_expr}, {_SKETCH_BITS})",
        }

    # The global aggregate over zero rows ensures one row per column even if the table is empty.
    return (
        _aggregate_per_column(rows, map(build_metrics, rows.schema), TASK_GROUP_EXPR)
        .union(_aggregate_per_column(rows.limit(0), map(build_metrics, rows.schema)))
        .groupBy("column_name")
        .agg(
            *exprs(
                "sum(size) AS row_count",
                "sum(nulls) AS null_count",
                "hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_estimate",
            )
        )
    )


def backup_losses(rows: DataFrame) -> DataFrame:
    """Count the values in each column that would not round-trip through a CSV backup.

    Empty strings are restored as null, timestamps lose their fractional seconds, and values with
    line breaks require a multiline restore.
    """

    def build_metrics(field: StructField) -> dict[str, str]:
        column = quoted(field.name)
        empty_expr = truncated_expr = multiline_expr = "0L"
        if isinstance(field.dataType, StringType):
            empty_expr = f"count_if({column} = '')"
            multiline_expr = (
                rf"count_if(contains({column}, '\n') OR contains({column}, '\r'))"
            )
        if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
            truncated_expr = (
                f"count_if(unix_micros(timestamp({column})) % 1000000 <> 0)"
            )
        return {
            "filled_values": f"count({column})",
            "emptied_values": empty_expr,
            "cut_fractions": truncated_expr,
            "multiline_values": multiline_expr,
        }

    return _aggregate_per_column(rows, map(build_metrics, rows.schema))


def profile_date_formats(rows: DataFrame, column: str, sender: str) -> DataFrame:
    """Count date strings by sender and format, including those with ambiguous day/month order.

    Values are pre-aggregated, so each distinct string is classified only once per sender.
    """
    is_ambiguous = f"date_form = 'numeric' AND {is_day_month_ambiguous('_text')}"
    return (
        rows.filter(f"{quoted(column)} IS NOT NULL")
        .groupBy(*exprs(quoted(sender), f"{quoted(column)} AS _text"))
        .agg(F.expr("count(*) AS _copies"))
        .selectExpr("*", f"{date_form('_text')} AS date_form")
        .groupBy(quoted(sender), "date_form")
        .agg(
            *exprs(
                "sum(_copies) AS value_count",
                "count(*) AS distinct_values",
                f"sum(IF({is_ambiguous}, _copies, 0)) AS ambiguous_values",
            )
        )
    )


def compute_split_points(rows: DataFrame, column: str, num_ranges: int) -> DataFrame:
    """Return quantiles that split a numeric or temporal column into ranges of similar row count."""
    if num_ranges < 2:
        raise ConfigurationError("A split needs at least two ranges")
    quantiles = ", ".join(f"{i / num_ranges}D" for i in range(1, num_ranges))
    percentile_expr = (
        f"percentile_approx({quoted(column)}, array({quantiles}), {_QUANTILE_ACCURACY})"
    )
    return (
        rows.selectExpr(f"{percentile_expr} AS points")
        .selectExpr("posexplode(points) AS (place, split_value)")
        .selectExpr("place + 1 AS split_no", "split_value")
    )


def _aggregate_per_column(
    rows: DataFrame, metrics: Iterable[Mapping[str, str]], *group_by: str
) -> DataFrame:
    """Compute all columns' metrics in a single pass and return one row per column and group."""
    structs = []
    for column, aggregates in zip(rows.columns, metrics, strict=True):
        fields = (f"{expr} AS {name}" for name, expr in aggregates.items())
        structs.append(f"struct({literal(column)} AS column_name, {', '.join(fields)})")
    metrics_df = rows.groupBy(*exprs(*group_by)).agg(
        F.expr(f"array({', '.join(structs)}) AS columns")
    )
    return metrics_df.selectExpr("inline(columns)")
