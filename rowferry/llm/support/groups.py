"""Group aggregates and running totals that tolerate heavily skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from rowferry.runtime.balance import get_shuffle_partitions, estimate_task_count
from rowferry.runtime.scratch import ScratchDir

Aggregate = tuple[Callable[[Column | str], Column], Column | str]


def with_group_aggregates(
    df: DataFrame, key: str, *, spread_by: str, **aggregates: Aggregate
) -> DataFrame:
    """Add per-key aggregates to each row, like a window but without one task handling a whole key.

    Each key is salted with a hash of ``spread_by``. Only the partial aggregates are combined per
    key, and the totals are joined back on the key and salt. The key must not be null.

    Args:
        aggregates: Maps each output name to ``(function, value)``. The function must also be able
            to combine its own partial results, as ``min``, ``max`` and ``sum`` can.
    """
    salted_df = df.withColumn(
        "_part", pmod(xxhash64(spread_by), get_shuffle_partitions(df))
    )
    partials_df = salted_df.groupBy(key, "_part").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items())
    )
    key_window = Window.partitionBy(key)
    totals_df = partials_df.withColumns(
        {
            name: agg_func(name).over(key_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted_df.join(totals_df, [key, "_part"]).drop("_part")


def with_running_total(
    df: DataFrame,
    value_column: str,
    output_column: str,
    *,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
    scratch: ScratchDir,
) -> DataFrame:
    """Add the sum of ``value_column`` over the preceding rows in each row's ``within`` group.

    The rows are range-partitioned and materialised so that retries cannot change the boundaries.
    The total of the preceding ranges enters each range's window as one extra carry row, so no
    collect, broadcast or join is needed.
    """
    num_partitions = estimate_task_count(df)
    partitioned_df = df.repartitionByRange(num_partitions, *within, *order)
    pinned_df = scratch.pin(partitioned_df.withColumn("_range", spark_partition_id()))

    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_ranges = (
        Window.partitionBy(*within).orderBy("_range").rowsBetween(*preceding_frame)
    )
    preceding_rows = (
        Window.partitionBy("_range", *within)
        .orderBy(asc_nulls_last("_is_carry"), *order)
        .rowsBetween(*preceding_frame)
    )
    carry_df = (
        pinned_df.groupBy(*within, "_range")
        .agg(F.sum(value_column).alias(value_column))
        .withColumns(
            {
                value_column: F.sum(value_column).over(preceding_ranges),
                "_is_carry": lit(True),
            }
        )
    )
    return (
        pinned_df.unionByName(carry_df, allowMissingColumns=True)
        .repartitionById(get_shuffle_partitions(df), "_range")
        .withColumn(
            output_column, coalesce(F.sum(value_column).over(preceding_rows), lit(0))
        )
        .filter(isnull("_is_carry"))
        .drop("_range", "_is_carry")
    )
