"""Assign consecutive row numbers without moving the table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from rowferry.functions.sql_text import quoted
from rowferry.runtime.balance import estimate_task_count
from rowferry.runtime.scratch import ScratchDir

# monotonically_increasing_id() uses this many low bits for the row, and the rest for the partition.
_ROW_BITS = 33


def partition_offset_expr(row_id: str = "monotonically_increasing_id()") -> str:
    """Return a SQL expression for a row's zero-based offset within its partition."""
    return f"({row_id} & {2**_ROW_BITS - 1})"


def add_row_numbers(
    df: DataFrame,
    column_name: str,
    order_by: Sequence[Column | str] = (),
    *,
    first: int = 1,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Prepend a column of consecutive row numbers that start at ``first`` and follow ``order_by``.

    Each sorted partition numbers its own rows, then adds the row counts of the preceding ones. The
    partitions are materialized in between, so a retried task cannot number a row differently. Ties
    are broken by input partition, which spreads a skewed value across many tasks.
    """
    scratch = scratch or ScratchDir.lasting(df.sparkSession)
    sorted_df = df
    if order_by:
        partitioned_df = df.repartitionByRange(
            estimate_task_count(df), *order_by, spark_partition_id()
        )
        sorted_df = partitioned_df.sortWithinPartitions(*order_by)
    indexed_df = scratch.pin(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _row_id")
    )

    partition_expr = f"CAST(shiftright(_row_id, {_ROW_BITS}) AS INT)"
    row_counts = dict(indexed_df.groupBy(expr(partition_expr)).count().collect())
    preceding_counts = (
        row_counts.get(index, 0) for index in range(max(row_counts, default=0))
    )
    starts_expr = f"from_json('{list(accumulate(preceding_counts, initial=first))}', 'array<bigint>')"
    row_number_expr = (
        f"{starts_expr}[{partition_expr}] + {partition_offset_expr('_row_id')}"
    )
    return indexed_df.selectExpr(
        f"{row_number_expr} AS {quoted(column_name)}", *map(quoted, df.columns)
    )


def limit_rows(df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows from the first partitions, materializing only those rows."""
    partition_start = f"shiftleft(bigint(spark_partition_id()), {_ROW_BITS}) AS start"
    counts_df = df.selectExpr(partition_start).groupBy("start").count()
    running_totals_df = counts_df.selectExpr(
        "*", "sum(count) OVER (ORDER BY start) AS total"
    )
    over_limit_df = running_totals_df.filter(f"total > {limit}")
    (cutoff_id,) = over_limit_df.selectExpr(
        f"min_by(start + count - total + {limit}, start)"
    ).first()
    if cutoff_id is None:
        return df
    scratch = ScratchDir.lasting(df.sparkSession)
    limited_df = scratch.pin(df.filter(f"monotonically_increasing_id() < {cutoff_id}"))
    if limited_df.count() == limit:
        return limited_df
    # After a shuffle, the full rows may be partitioned differently than when they were counted.
    numbered_df = add_row_numbers(df, "_row_no", scratch=scratch)
    return numbered_df.filter(f"_row_no <= {limit}").drop("_row_no")
