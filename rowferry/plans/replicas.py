"""Reconciliation and repair plans for the replicas."""

from pyspark.sql import DataFrame, SparkSession

from rowferry.operators import reconcile
from rowferry.plans.rehearsal import Sandbox
from rowferry.plans.warehouse import LINE_KEY, REPLICAS, read_tables


def replica_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accounts that are missing, extra or changed in the replica."""
    return reconcile.diff_by_key(
        *_read_source_and_replica(spark, folder, "app_users"), ["id"]
    )


def replica_diff_keyless(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct post whose row count differs between source and replica."""
    return reconcile.diff_keyless(*_read_source_and_replica(spark, folder, "posts"))


def replica_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compare inbound line counts, pallet totals and row contents per warehouse and day."""
    group_exprs = {"warehouse_id": "warehouse_id", "add_day": "date(add_time)"}
    return reconcile.compute_control_totals(
        *_read_source_and_replica(spark, folder, "inbound_lines"), group_exprs, "qty"
    )


def replica_range_narrowing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the account id ranges that need resyncing, at five decreasing range widths."""
    return reconcile.find_differing_ranges(
        *_read_source_and_replica(spark, folder, "app_users"), "id"
    )


def sync_gap_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many line keys the inbound replica is missing, to decide whether to sync."""
    return reconcile.estimate_missing_keys(
        *_read_source_and_replica(spark, folder, "inbound_lines"), LINE_KEY
    )


def replica_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user ids referenced by the posts replica but missing from the accounts replica."""
    tables = read_tables(spark, folder, "posts_replica", "users_replica", "app_users")
    orphans = reconcile.orphans(
        *tables.values(), child_key="user_id", parent_key="id", time_column="created_at"
    )
    return orphans.withColumnsRenamed(
        {"child_rows": "post_rows", "latest": "last_post_at"}
    )


def replica_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the source accounts into the replica and return each row with its outcome."""
    sandbox = Sandbox(spark, folder)
    replica = sandbox.replica_of("app_users")
    report = reconcile.upsert(sandbox.source.read("app_users"), replica)
    return (
        replica.read()
        .join(report.outcomes, "id", "left")
        .fillna({"outcome": "unchanged"})
    )


def _read_source_and_replica(
    spark: SparkSession, folder: str, table_name: str
) -> list[DataFrame]:
    return list(read_tables(spark, folder, table_name, REPLICAS[table_name]).values())
