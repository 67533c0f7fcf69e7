"""Audits for master data issues that cause the snapshot to exclude or overcount stock.

Lines and master rows are both aggregated by key before they are joined, which avoids row fan-out
and skew from hot article keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowferry.operators.snapshot import (
    ARTICLE_KEY,
    PACK_KEY,
    STOCK_KEY,
    MasterData,
    StockScope,
    filter_by_scope,
    get_pallet_sizes,
)
from rowferry.runtime.frames import exprs
from rowferry.runtime.joins import join_aggregate


def find_excluded_stock(
    lines: DataFrame, master_data: MasterData, scope: StockScope
) -> DataFrame:
    """Return in-scope stock that produces no snapshot rows, with the first applicable reason."""
    return (
        _stock_with_setup_counts(lines, master_data, scope)
        .selectExpr(
            *STOCK_KEY,
            """CASE WHEN article_rows IS NULL THEN 'no_sku'
                    WHEN pallet_rows IS NULL THEN 'no_warehouse_row'
                    WHEN pallet_rows = 0 THEN 'no_pallet_pack'
                    WHEN usable_pallet_rows = 0 THEN 'other_pack_owner' END AS reason""",
            "line_count",
            "qty_pallet",
        )
        .filter("reason IS NOT NULL")
    )


def find_overcounted_stock(
    lines: DataFrame, master_data: MasterData, scope: StockScope
) -> DataFrame:
    """Return stock that is duplicated in the snapshot or whose customer is not the pack owner."""
    return (
        _stock_with_setup_counts(lines, master_data, scope)
        .selectExpr("*", "article_rows * usable_pallet_rows AS copies")
        .selectExpr(
            *STOCK_KEY,
            "copies",
            "line_count",
            "copies * line_count AS snapshot_rows",
            f"customer_id <> {scope.owner_value} AS foreign_customer",
        )
        .filter("copies > 1 OR (copies = 1 AND foreign_customer)")
    )


def _stock_with_setup_counts(
    lines: DataFrame, master_data: MasterData, scope: StockScope
) -> DataFrame:
    """Aggregate lines by article and warehouse, and add the counts of matching master rows."""
    article_counts = (
        filter_by_scope(master_data.sku_master, scope)
        .groupBy(*ARTICLE_KEY)
        .agg(expr("count(*) AS article_rows"))
    )
    size_counts = (
        get_pallet_sizes(master_data)
        .groupBy(*PACK_KEY, "pack_owner")
        .agg(expr("count(*) AS sizes"))
    )
    setup_counts = (
        join_aggregate(
            filter_by_scope(master_data.sku_warehouse, scope),
            size_counts,
            PACK_KEY,
            "left",
        )
        .selectExpr("*", "IF(pack_id IS NULL, 0, coalesce(sizes, 0)) AS matches")
        .groupBy(*STOCK_KEY)
        .agg(
            *exprs(
                "sum(matches) AS pallet_rows",
                f"sum(IF(pack_owner = {scope.owner_value}, matches, 0)) AS usable_pallet_rows",
            )
        )
    )
    return (
        filter_by_scope(lines, scope)
        .groupBy(*STOCK_KEY)
        .agg(*exprs("count(*) AS line_count", "sum(qty) AS qty_pallet"))
        .join(setup_counts, STOCK_KEY, "left")
        .join(article_counts, ARTICLE_KEY, "left")
    )
