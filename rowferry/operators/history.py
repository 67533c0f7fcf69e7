"""Query and repair the history table that the daily snapshot appends to.

A *run* is one ``stock_date`` value, and a *stock day* is a date with at least one run. The number
of stock days is bounded by the calendar regardless of table size, so per-day lookups are broadcast
and per-pallet window partitions stay small.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from rowferry.runtime.frames import exprs
from rowferry.sources.table import Table

log = logging.getLogger(__name__)

_STOCK_DAY_EXPR = "date(stock_date) AS stock_day"


def filter_latest_runs(history_df: DataFrame) -> DataFrame:
    """Return only the rows from the latest run of each day."""
    latest_runs_df = _get_stock_days(history_df).selectExpr("last_run AS stock_date")
    return history_df.join(broadcast(latest_runs_df), "stock_date", "left_semi")


def daily_balance(history_df: DataFrame) -> DataFrame:
    """Aggregate lines, pallets and quantities by day, organization, warehouse, customer and SKU."""
    return (
        filter_latest_runs(history_df)
        .groupBy(
            *exprs(
                _STOCK_DAY_EXPR, "organization_id", "warehouse_id", "customer_id", "sku"
            )
        )
        .agg(
            *exprs(
                "count(*) AS line_count",
                "count(DISTINCT pallet_id) AS pallet_labels",
                "sum(qty_pallet) AS qty_pallet",
                "sum(qty_each) AS qty_each",
            )
        )
    )


def compute_daily_changes(history_df: DataFrame) -> DataFrame:
    """Return the lines that ``arrived``, ``left`` or ``changed`` between consecutive stock days.

    Each row is emitted as "after" for its own day and as "before" for the next, so a single
    aggregation replaces a self-join.
    """
    return (
        history_df.filter("sortir_id IS NOT NULL AND sortir_line_id IS NOT NULL")
        .join(
            broadcast(_build_stock_calendar(history_df)), expr("stock_date = last_run")
        )
        .selectExpr(
            "sortir_id",
            "sortir_line_id",
            "coalesce(qty_pallet, 0) AS qty",
            "stack(2, IF(day_no > 0, stock_day, NULL), true, next_day, false) AS (day, is_after)",
        )
        .filter("day IS NOT NULL")
        .groupBy(*exprs("day AS stock_day", "sortir_id", "sortir_line_id"))
        .agg(
            *exprs(
                "sum(qty) FILTER (WHERE NOT is_after) AS qty_before",
                "sum(qty) FILTER (WHERE is_after) AS qty_after",
            )
        )
        .filter("NOT qty_before <=> qty_after")
        .selectExpr(
            "stock_day",
            "sortir_id",
            "sortir_line_id",
            """CASE WHEN qty_before IS NULL THEN 'arrived'
                    WHEN qty_after IS NULL THEN 'left'
                    ELSE 'changed' END AS movement""",
            "qty_before",
            "qty_after",
        )
    )


def compute_dwell_periods(history_df: DataFrame) -> DataFrame:
    """Find each period of consecutive stock days on which a pallet was present (gaps and islands).

    A date with no run does not end a period, since the stock on that date is unknown.
    """
    pallet_key = ["warehouse_id", "pallet_id"]
    period_id_expr = f"day_no - row_number() OVER (PARTITION BY {', '.join(pallet_key)} ORDER BY day_no)"
    return (
        history_df.filter("pallet_id IS NOT NULL")
        .selectExpr(*pallet_key, _STOCK_DAY_EXPR)
        .distinct()
        .join(broadcast(_build_stock_calendar(history_df)), "stock_day")
        .selectExpr("*", f"{period_id_expr} AS spell")
        .groupBy(*pallet_key, "spell")
        .agg(
            *exprs(
                "min(stock_day) AS first_day",
                "max(stock_day) AS last_day",
                "int(count(*)) AS recorded_days",
                "datediff(max(stock_day), min(stock_day)) + 1 AS calendar_days",
                "bool_or(next_day IS NULL) AS still_open",
            )
        )
        .drop("spell")
    )


def audit_daily_runs(history_df: DataFrame) -> DataFrame:
    """Classify each date from the first run to the last as ``missed``, ``ok`` or ``rerun``."""
    run_counts_df = _count_runs_per_day(history_df)
    date_range_df = run_counts_df.selectExpr(
        "sequence(min(stock_day), max(stock_day)) AS dates"
    )
    return (
        date_range_df.selectExpr("explode(dates) AS stock_day")
        .join(run_counts_df, "stock_day", "left")
        .fillna(0)
        .selectExpr("*", "decode(runs, 0, 'missed', 1, 'ok', 'rerun') AS verdict")
    )


def delete_superseded_runs(table: Table) -> int:
    """Delete all but the latest run of each day in one commit; return the deleted row count."""
    reruns_df = _count_runs_per_day(table.read()).filter("runs > 1")
    superseded_counts = dict(reruns_df.select("stock_day", "surplus_rows").collect())
    if days := sorted(superseded_counts):
        table.replace_days(
            filter_latest_runs(table.read_days("stock_date", days)), "stock_date", days
        )
    log.info(
        "Removed %d rows of %d days from %s",
        sum(superseded_counts.values()),
        len(days),
        table.name,
    )
    return sum(superseded_counts.values())


def _get_stock_days(history_df: DataFrame) -> DataFrame:
    return history_df.groupBy(expr(_STOCK_DAY_EXPR)).agg(
        expr("max(stock_date) AS last_run")
    )


def _build_stock_calendar(history_df: DataFrame) -> DataFrame:
    """Return each stock day with its latest run, zero-based index and next stock day."""
    return (
        _get_stock_days(history_df)
        .selectExpr("sort_array(collect_list(struct(stock_day, last_run))) AS days")
        .selectExpr("days", "posexplode(days) AS (day_no, day)")
        .selectExpr("day.*", "day_no", "get(days, day_no + 1).stock_day AS next_day")
    )


def _count_runs_per_day(history_df: DataFrame) -> DataFrame:
    return (
        history_df.groupBy("stock_date")
        .agg(expr("count(*) AS size"))
        .groupBy(expr(_STOCK_DAY_EXPR))
        .agg(
            *exprs(
                "count(*) AS runs",
                "sum(size) AS row_count",
                "sum(size) - max_by(size, stock_date) AS surplus_rows",
            )
        )
    )
