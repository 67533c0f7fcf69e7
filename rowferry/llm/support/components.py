"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rowferry.runtime.balance import estimate_task_count
from rowferry.runtime.joins import join_aggregate
from rowferry.runtime.scratch import ScratchDir


def find_connected_components(links: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Link each node directly to the smallest node in its connected component.

    ``links`` is a materialised edge list of ``child`` and a smaller ``parent``. In the result,
    every node except the smallest of its component appears as a child exactly once. No step
    increases the edge count or collects a node's neighbours, and the number of steps is
    logarithmic in a component's diameter.
    """
    steps = cycle((_large_star, _small_star))
    pinned_df, unchanged_steps = None, 0
    while unchanged_steps < 2:
        min_parents_df = links.groupBy(col("child").alias("node")).agg(
            F.min("parent").alias("least")
        )
        by_edge = next(steps)(links, min_parents_df).groupBy("child", "parent")
        distinct_df = by_edge.agg(F.max("is_new").alias("is_new")).coalesce(
            estimate_task_count(links)
        )
        previous_df = pinned_df
        pinned_df = scratch.pin(distinct_df)
        if previous_df is not None:
            scratch.release(previous_df)
        links = pinned_df.drop("is_new")
        unchanged_steps = (
            unchanged_steps + 1 if pinned_df.filter("is_new").isEmpty() else 0
        )
    return links


def _large_star(links: DataFrame, smallest: DataFrame) -> DataFrame:
    """Relink each child to its parent's smallest parent, if there is one."""
    return join_aggregate(links, smallest, {"node": "parent"}, "left").selectExpr(
        "child", "coalesce(least, parent) AS parent", "least IS NOT NULL AS is_new"
    )


def _small_star(links: DataFrame, smallest: DataFrame) -> DataFrame:
    """Keep each child's edge to its smallest parent, and link its other parents to that one."""
    return join_aggregate(links, smallest, {"node": "child"}, "inner").selectExpr(
        "IF(parent = least, child, parent) AS child",
        "parent != least AS is_new",
        "least AS parent",
    )
