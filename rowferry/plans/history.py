"""Reporting and cleanup plans for the stock history."""

from pyspark.sql import DataFrame, SparkSession

from rowferry.operators import history
from rowferry.operators.copying import create_from_rows
from rowferry.plans.rehearsal import Sandbox
from rowferry.plans.warehouse import DAILY_HISTORY_RULES, LINE_KEY, read_table


def stock_daily_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the balance per day, warehouse, customer and SKU, deduplicating reruns."""
    sandbox = Sandbox(spark, folder)
    balance_df = history.daily_balance(sandbox.source.read("stock_history"))
    return sandbox.target.read(
        create_from_rows(balance_df, sandbox.target, "daily_balance").table
    )


def stock_day_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines added, removed or changed between consecutive snapshots."""
    return history.compute_daily_changes(read_table(spark, folder, "stock_history"))


def stock_dwell_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dwell time for each continuous period a pallet spent in inbound stock."""
    return history.compute_dwell_periods(read_table(spark, folder, "stock_history"))


def stock_history_run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each date's snapshot was missed, ran once or was rerun."""
    return history.audit_daily_runs(read_table(spark, folder, "stock_history"))


def stock_history_drop_reruns(spark: SparkSession, folder: str) -> DataFrame:
    """Delete all but the latest run of each day and return the remaining stock history."""
    table = Sandbox(spark, folder).copy_of("stock_history", rules=DAILY_HISTORY_RULES)
    history.delete_superseded_runs(table)
    return table.read().select("id", "stock_date", *LINE_KEY, "sku", "qty_each")
