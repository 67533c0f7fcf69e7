"""Key validation and surrogate id assignment for warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from rowferry.operators import keys
from rowferry.plans.warehouse import LINE_KEY, read_table, read_tables, warehouse
from rowferry.runtime.frames import union_table_reports

# Columns of the intended unique index on each master table.
MASTER_INDEXES = {
    "sku_master": ("organization_id", "customer_id", "sku"),
    "sku_warehouse": ("organization_id", "customer_id", "sku", "warehouse_id"),
    "pack_details": ("organization_id", "customer_id", "pack_id", "pack_uom"),
}


def unique_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the document and line numbers that would violate the inbound lines' primary key."""
    return keys.find_key_violations(
        read_table(spark, folder, "inbound_lines"), LINE_KEY
    )


def unique_index_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each master table's unique index can be created on its existing rows."""
    tables = read_tables(spark, folder, *MASTER_INDEXES)
    return union_table_reports(
        {
            name: keys.check_unique_index(tables[name], key)
            for name, key in MASTER_INDEXES.items()
        }
    )


def sync_unique_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the usernames and emails that would violate a unique index in an account sync."""
    source, replica = read_tables(spark, folder, "app_users", "users_replica").values()
    return keys.find_sync_conflicts(source, replica, "id", ["username", "email"])


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign ids to inbound lines by scan time, starting after the stock history's maximum id."""
    source = warehouse(spark, folder)
    sort_columns = ["add_time", *LINE_KEY]
    lines = source.read("inbound_lines").select(*sort_columns)
    history = source.table("stock_history")
    return keys.assign_ids(
        lines, history, "id", [asc_nulls_last(name) for name in sort_columns]
    )
