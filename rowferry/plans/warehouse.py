"""Warehouse database configuration: table keys, replicas and nightly job settings."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowferry.operators.snapshot import HISTORY_RULES, StockScope
from rowferry.runtime.frames import map_concurrently
from rowferry.runtime.joins import build_salted_join_clause
from rowferry.sources.folder import FolderEndpoint
from rowferry.sources.rules import Index, TableRules

RUN_TIME = datetime(2025, 11, 25, 2)
STOCK_SCOPE = StockScope(organization="ORG1", warehouses=("W0", "W1"), pack_owner="C1")

LINE_KEY = ("sortir_id", "sortir_line_id")
ACCOUNT_RULES = TableRules(primary_key=("id",), not_null=("id",))
DAILY_HISTORY_RULES = replace(HISTORY_RULES, day_column="stock_date")

# Parquet does not store keys or indexes, so they are declared here.
TABLE_RULES = {
    "app_users": ACCOUNT_RULES,
    "users_replica": ACCOUNT_RULES,
    "inbound_lines": TableRules(primary_key=LINE_KEY),
    "posts": TableRules(indexes=(Index("by_author", ("user_id",)),)),
    "stock_history": HISTORY_RULES,
}

# Maps each replicated table to its lagging replica on the target server.
REPLICAS = {
    "app_users": "users_replica",
    "inbound_lines": "inbound_replica",
    "posts": "posts_replica",
}

ACTIVE_ACCOUNTS = "SELECT * FROM app_users WHERE active = 1"


def warehouse(spark: SparkSession, folder: str) -> FolderEndpoint:
    """Return a read-only endpoint for the tables in the folder."""
    return FolderEndpoint(spark, folder, read_only=True, rules=TABLE_RULES)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return warehouse(spark, folder).read(name)


def read_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """Return DataFrames keyed by table name in the given order, fetching schemas concurrently."""
    dfs = map_concurrently(spark, warehouse(spark, folder).read, names)
    return dict(zip(names, dfs, strict=True))


def build_posts_authors_join_clause(
    source: FolderEndpoint, condition: str = "true"
) -> str:
    """Build a FROM clause joining filtered posts ``p`` to accounts ``u``, salting hot author keys."""
    posts_join_side = (f"(SELECT * FROM posts WHERE {condition})", "p", "user_id")
    posts_df = source.read("posts").filter(condition)
    return build_salted_join_clause(posts_df, posts_join_side, ("app_users", "u", "id"))
