"""Plans that sync source tables to their replicas on the target server."""

from pyspark.sql import DataFrame, SparkSession

from rowferry.operators import sync
from rowferry.plans.rehearsal import Sandbox, read_added_rows, stopping_at
from rowferry.plans.warehouse import LINE_KEY, REPLICAS, TABLE_RULES, read_tables
from rowferry.runtime.frames import (
    union_table_reports,
    create_local_df,
    map_concurrently,
)
from rowferry.sources.rules import NO_RULES
from rowferry.streaming.sync import sync_stream

SYNCED_TABLES = (
    *REPLICAS,
    "stock_history",
    "sku_master",
    "sku_warehouse",
    "pack_details",
)


def sync_table(spark: SparkSession, folder: str) -> DataFrame:
    """Sync accounts by primary key and return the replica."""
    sandbox = Sandbox(spark, folder)
    replica = sandbox.replica_of("app_users")
    sync.sync_table(sandbox.source.table("app_users"), sandbox.target)
    return replica.read()


def sync_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Sync posts on an explicit key of author and creation time and return the inserted rows."""
    sandbox = Sandbox(spark, folder)
    replica = sandbox.replica_of("posts")
    sync.sync_table(
        sandbox.source.table("posts"), sandbox.target, key=["user_id", "created_at"]
    )
    return read_added_rows(replica)


def sync_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Sync inbound lines by document and line ID, quarantining null keys; return the replica."""
    sandbox = Sandbox(spark, folder)
    replica = sandbox.replica_of("inbound_lines")
    sync.sync_table(
        sandbox.source.table("inbound_lines"),
        sandbox.target,
        rejects="lines_without_key",
    )
    return replica.read()


def sync_by_row(spark: SparkSession, folder: str) -> DataFrame:
    """Sync posts by full-row comparison, since they have no key, and return the replica."""
    sandbox = Sandbox(spark, folder)
    replica = sandbox.replica_of("posts")
    sync.sync_table(sandbox.source.table("posts"), sandbox.target)
    return replica.read()


def sync_by_row_strict_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the posts inserted without null-safe equality, including every post with a null."""
    sandbox = Sandbox(spark, folder)
    replica = sandbox.replica_of("posts")
    sync.sync_table(sandbox.source.table("posts"), sandbox.target, null_safe=False)
    return read_added_rows(replica)


def sync_by_row_collated(spark: SparkSession, folder: str) -> DataFrame:
    """Return the posts inserted when title comparison is case- and accent-insensitive."""
    sandbox = Sandbox(spark, folder)
    replica = sandbox.replica_of("posts")
    sync.sync_table(
        sandbox.source.table("posts"),
        sandbox.target,
        collation=sync.CASE_ACCENT_INSENSITIVE_COLLATION,
    )
    return read_added_rows(replica)


def sync_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the target SKU master after an initial load creates it and a second sync is a no-op."""
    sandbox = Sandbox(spark, folder)
    source_table = sandbox.source.table("Sku_Master")
    sync.sync_table(source_table, sandbox.target)
    sync.sync_table(source_table, sandbox.target)
    return sandbox.target.read(source_table.name)


def sync_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a stock history sync between commits, resume it and return the replica."""
    sandbox = Sandbox(spark, folder)
    source_table = sandbox.source.table("stock_history")
    replica = sandbox.target.create(
        source_table.name, source_table.schema, source_table.rules
    )
    with stopping_at(step=2) as stop_hook:
        sync.sync_table(source_table, sandbox.target, commits=3, after_commit=stop_hook)
    sync.sync_table(source_table, sandbox.target)
    return replica.read().select(
        "id", "warehouse_id", "sku", "qty_each", "stock_date", "note_text"
    )


def sync_first_load_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt the initial load of inbound lines, rerun it and return the target table."""
    sandbox = Sandbox(spark, folder)
    source_table = sandbox.source.table("inbound_lines")
    with stopping_at(step=2) as stop_hook:
        sync.sync_table(source_table, sandbox.target, commits=4, after_commit=stop_hook)
    sync.sync_table(source_table, sandbox.target, commits=2)
    return sandbox.target.read(source_table.name)


def sync_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return a dry-run report of what a sync would insert into each replica."""
    tables = read_tables(spark, folder, *REPLICAS, *REPLICAS.values())
    primary_keys = {
        name: TABLE_RULES.get(name, NO_RULES).primary_key for name in REPLICAS
    }
    return union_table_reports(
        {
            name: sync.preview_sync(
                tables[name], tables[replica_name], primary_keys[name]
            )
            for name, replica_name in REPLICAS.items()
        }
    )


def sync_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the database to a target with only the three replicas; return one row per table."""
    sandbox = Sandbox(spark, folder)
    map_concurrently(spark, sandbox.replica_of, REPLICAS)

    def build_summary_row(report: sync.SyncReport) -> tuple[str, str, bool, int, int]:
        target_count = sandbox.target.read(report.table).count()
        return (
            report.table,
            report.strategy,
            report.created,
            report.synced_rows,
            target_count,
        )

    return create_local_df(
        spark,
        map_concurrently(
            spark,
            build_summary_row,
            sync.sync_tables(sandbox.source, sandbox.target, SYNCED_TABLES),
        ),
        "table_name string, strategy string, created boolean, inserted_rows bigint, "
        "target_rows bigint",
    )


def sync_stream_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines streamed into the inbound replica, deduplicated by key across a restart."""
    sandbox = Sandbox(spark, folder)
    replica = sandbox.replica_of("inbound_lines")
    for lines_df in sandbox.arrivals("inbound_lines"):
        sync_stream(lines_df, replica, LINE_KEY, sandbox.folder / "checkpoint")
    return read_added_rows(replica).select(*LINE_KEY, "sku", "qty", "add_time")
