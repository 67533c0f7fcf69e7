"""Stock snapshot plans: individual steps, variants, and audits of excluded or overcounted stock."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from rowferry.operators import snapshot, snapshot_audit
from rowferry.operators.decoding import add_raw_fields
from rowferry.operators.nightly import run_nightly_close
from rowferry.operators.snapshot import HISTORY_RULES, MasterData, StockScope
from rowferry.plans.rehearsal import Sandbox, read_added_rows, stopping_at
from rowferry.plans.warehouse import (
    DAILY_HISTORY_RULES,
    LINE_KEY,
    RUN_TIME,
    STOCK_SCOPE,
    read_tables,
)
from rowferry.runtime.frames import exprs, run_concurrently
from rowferry.sources.csv_reader import read_records
from rowferry.sources.folder import FolderTable
from rowferry.sources.rules import TableRules
from rowferry.streaming.stock import get_current_balance, maintain_live_balance

_LINE_COLUMNS = (
    *LINE_KEY,
    "organization_id",
    "warehouse_id",
    "customer_id",
    "sku",
    "qty",
)
_PALLET_COLUMNS = ("pack_id", "pack_owner", "units_per_pallet")
_ARTICLE_COLUMNS = ("warehouse_id", "customer_id", "sku")
_SNAPSHOT_COLUMNS = (
    *LINE_KEY,
    *_ARTICLE_COLUMNS,
    "packey",
    "qty_pallet",
    "qty_each",
    "stock_date",
)
_ROW_COUNT_EXPR = "count(*) AS row_count"
_TOTAL_UNITS_EXPR = "sum(qty_each) AS qty_each"


def stock_join_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Join each inbound line to every matching SKU master row."""
    return snapshot.join_articles(*_read_stock_inputs(spark, folder)).select(
        *_LINE_COLUMNS, "active_flag"
    )


def stock_join_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each inbound line to the pack configured for its SKU and warehouse."""
    return snapshot.join_warehouse_packs(*_read_stock_inputs(spark, folder)).select(
        *_LINE_COLUMNS, "pack_id"
    )


def stock_join_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each SKU's warehouse configuration to the pallet sizes of its pack."""
    _, master_data = _read_stock_inputs(spark, folder)
    joined_df = snapshot.join_pallet_sizes(master_data.sku_warehouse, master_data)
    return joined_df.select(*snapshot.STOCK_KEY, *_PALLET_COLUMNS)


def stock_lines_with_packs(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich lines that have a known SKU with their pack and pallet size, null if missing."""
    return snapshot.join_lines_with_packs(*_read_stock_inputs(spark, folder)).select(
        *_LINE_COLUMNS, "active_flag", *_PALLET_COLUMNS
    )


def stock_scope_filter(
    spark: SparkSession, folder: str, scope: StockScope = STOCK_SCOPE
) -> DataFrame:
    """Return the rows of ``stock_lines_with_packs`` that are within the snapshot scope."""
    lines_df, master_data = _read_stock_inputs(spark, folder)
    # Filter the inputs first, since Spark cannot push predicates below a salted join.
    scoped_master_data = MasterData(
        *(snapshot.filter_by_scope(df, scope) for df in vars(master_data).values())
    )
    joined_df = snapshot.join_lines_with_packs(
        snapshot.filter_by_scope(lines_df, scope), scoped_master_data
    )
    return snapshot.filter_by_scope(joined_df, scope).select(
        *_LINE_COLUMNS, "active_flag", *_PALLET_COLUMNS
    )


def stock_projection(
    spark: SparkSession,
    folder: str,
    scope: StockScope = STOCK_SCOPE,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Preview the snapshot rows without assigning IDs or writing to the history table."""
    return snapshot.snapshot_rows(*_read_stock_inputs(spark, folder), scope, run_time)


def stock_snapshot(
    spark: SparkSession,
    folder: str,
    scope: StockScope = STOCK_SCOPE,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Take the daily snapshot and return the rows appended to the stock history."""
    lines_df, master_data, history = _prepare_stock_and_history(spark, folder)
    snapshot.take_snapshot(lines_df, master_data, history, scope, run_time)
    return read_added_rows(history)


def stock_snapshot_active_only(spark: SparkSession, folder: str) -> DataFrame:
    """Take a snapshot of active SKUs only and return the appended rows."""
    return stock_snapshot(spark, folder, replace(STOCK_SCOPE, active_only=True)).select(
        *_SNAPSHOT_COLUMNS
    )


def stock_snapshot_all_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot all stock using each customer's own packs and return the appended totals."""
    return (
        stock_snapshot(spark, folder, StockScope())
        .groupBy("organization_id", "warehouse_id", "customer_id")
        .agg(
            *exprs(_ROW_COUNT_EXPR, "sum(qty_pallet) AS qty_pallet", _TOTAL_UNITS_EXPR)
        )
    )


def stock_snapshot_replace_day(
    spark: SparkSession, folder: str, run_time: datetime = datetime(2025, 11, 24, 9)
) -> DataFrame:
    """Overwrite one day's snapshot twice and return the history totals per run."""
    lines_df, master_data, history = _prepare_stock_and_history(
        spark, folder, DAILY_HISTORY_RULES
    )
    for _ in range(2):
        snapshot.take_snapshot(
            lines_df, master_data, history, STOCK_SCOPE, run_time, replace_day=True
        )
    return (
        history.read()
        .groupBy("stock_date")
        .agg(*exprs(_ROW_COUNT_EXPR, _TOTAL_UNITS_EXPR))
    )


def stock_snapshot_backfill(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2025, 11, 1),
    last_day: date = date(2025, 11, 23),
) -> DataFrame:
    """Backfill the missing days in the date range and return the rows appended to the history."""
    lines_df, master_data, history = _prepare_stock_and_history(spark, folder)
    snapshot.backfill(
        lines_df,
        master_data,
        history,
        STOCK_SCOPE,
        first_day=first_day,
        last_day=last_day,
        run_at=RUN_TIME.time(),
    )
    return read_added_rows(history).select(*_SNAPSHOT_COLUMNS)


def stock_snapshot_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Report the stock excluded from the snapshot and which master data it is missing."""
    excluded_df = snapshot_audit.find_excluded_stock(
        *_read_stock_inputs(spark, folder), STOCK_SCOPE
    )
    return excluded_df.select(*_ARTICLE_COLUMNS, "reason", "line_count", "qty_pallet")


def stock_snapshot_overcounts(spark: SparkSession, folder: str) -> DataFrame:
    """Report the stock that the snapshot duplicates or records for the wrong customer."""
    overcounted_df = snapshot_audit.find_overcounted_stock(
        *_read_stock_inputs(spark, folder), STOCK_SCOPE
    )
    return overcounted_df.select(
        *_ARTICLE_COLUMNS, "copies", "line_count", "snapshot_rows", "foreign_customer"
    )


def stock_snapshot_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all inbound lines across a restart and return the live stock balance."""
    sandbox = Sandbox(spark, folder)
    master_data = MasterData.read_from(sandbox.source)
    checkpoint = sandbox.folder / "checkpoint"
    for lines_df in sandbox.arrivals("inbound_lines"):
        maintain_live_balance(
            lines_df, master_data, STOCK_SCOPE, sandbox.target, "live_stock", checkpoint
        )
    return get_current_balance(sandbox.target.table("live_stock")).drop(
        "organization_id"
    )


def nightly_close(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt the nightly close before its backup, rerun it and return the backup's totals."""
    sandbox = Sandbox(spark, folder)
    _, history, master_data = run_concurrently(
        spark,
        lambda: sandbox.replica_of("inbound_lines"),
        lambda: sandbox.copy_of("stock_history"),
        lambda: MasterData.read_from(sandbox.source),
    )
    backup_folder = sandbox.folder / "nights"
    job_args = (
        sandbox.source.table("inbound_lines"),
        sandbox.target,
        master_data,
        history,
        backup_folder,
    )
    with stopping_at(step=2) as stop_hook:
        run_nightly_close(
            *job_args, scope=STOCK_SCOPE, run_time=RUN_TIME, after_stage=stop_hook
        )
    run_nightly_close(*job_args, scope=STOCK_SCOPE, run_time=RUN_TIME)
    exported_df = add_raw_fields(
        read_records(spark, [backup_folder]), *_ARTICLE_COLUMNS, "qty_each"
    )
    quantities_df = exported_df.selectExpr(
        *_ARTICLE_COLUMNS, "try_cast(qty_each AS DECIMAL(28, 3)) AS qty_each"
    )
    return quantities_df.groupBy(*_ARTICLE_COLUMNS).agg(
        *exprs(_ROW_COUNT_EXPR, _TOTAL_UNITS_EXPR)
    )


def _read_stock_inputs(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, MasterData]:
    table_names = ("inbound_lines", "sku_master", "sku_warehouse", "pack_details")
    tables = read_tables(spark, folder, *table_names)
    return tables.pop("inbound_lines"), MasterData(**tables)


def _prepare_stock_and_history(
    spark: SparkSession, folder: str, rules: TableRules = HISTORY_RULES
) -> tuple[DataFrame, MasterData, FolderTable]:
    """Return the inbound lines, the master data and a sandbox copy of the history table."""
    (lines_df, master_data), history = run_concurrently(
        spark,
        lambda: _read_stock_inputs(spark, folder),
        lambda: Sandbox(spark, folder).copy_of("stock_history", rules=rules),
    )
    return lines_df, master_data, history
