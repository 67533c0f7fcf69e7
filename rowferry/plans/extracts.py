"""Extraction plans for the warehouse: table scans, user queries, limits and pagination."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowferry.operators import extract
from rowferry.operators.paging import Pager, SortKey
from rowferry.plans.warehouse import (
    ACTIVE_ACCOUNTS,
    RUN_TIME,
    build_posts_authors_join_clause,
    read_table,
    warehouse,
)

PALLETS_BY_CUSTOMER = """
    SELECT warehouse_id, customer_id, count(*) AS line_count, sum(qty) AS qty_pallet
    FROM Inbound_Lines
    GROUP BY warehouse_id, customer_id;
"""

NEW_ACCOUNTS_WITH_POSTS = """
    SELECT u.id, u.name, u.email, p.title, p.created_at
    FROM {}
    WHERE u.created_at >= '2024-01-01'
"""


def table_scan(
    spark: SparkSession, folder: str, table_name: str = "INBOUND_LINES"
) -> DataFrame:
    """Return all rows of a table. The table name is case-insensitive."""
    return read_table(spark, folder, table_name)


def query_source(
    spark: SparkSession, folder: str, query: str = PALLETS_BY_CUSTOMER
) -> DataFrame:
    """Run a user-supplied SELECT, defaulting to pallet totals per warehouse and customer."""
    return warehouse(spark, folder).query(query)


def filter_project(spark: SparkSession, folder: str) -> DataFrame:
    """Return contact columns for active accounts, with predicate pushdown and column pruning."""
    return (
        warehouse(spark, folder)
        .query(ACTIVE_ACCOUNTS)
        .select("id", "username", "email")
    )


def join_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Join accounts created since 2024 to their posts."""
    source = warehouse(spark, folder)
    return source.query(
        NEW_ACCOUNTS_WITH_POSTS.format(build_posts_authors_join_clause(source))
    )


def row_count(spark: SparkSession, folder: str, query: str | None = None) -> DataFrame:
    """Count the rows returned by a query, defaulting to the ``join_extract`` query."""
    df = warehouse(spark, folder).query(query) if query else join_extract(spark, folder)
    return extract.count_rows(df)


def limit_rows(spark: SparkSession, folder: str, limit: int = 1000) -> DataFrame:
    """Return the first ``limit`` stock history rows, ordered by id."""
    return extract.limit_rows(read_table(spark, folder, "stock_history"), limit, ["id"])


def recent_rows(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME, days: int = 30
) -> DataFrame:
    """Return accounts with a login in the last ``days`` days, relative to ``run_time``."""
    accounts = read_table(spark, folder, "app_users")
    recent_df = extract.recent_rows(accounts, "last_login", run_time, days)
    return recent_df.select("id", "username", "email", "last_login")


def page_rows(spark: SparkSession, folder: str, page_size: int = 1000) -> DataFrame:
    """Return the middle page of the stock history, ordered by date descending, then SKU and id."""
    columns = ("id", "stock_date", "sku", "qty_each")
    history = read_table(spark, folder, "stock_history").select(*columns)
    sort_keys = [SortKey("stock_date", descending=True), SortKey("sku"), SortKey("id")]
    pager = Pager(history, sort_keys, page_size)
    page = pager.page(pager.row_count // page_size // 2)
    return page.select("id", "row_no", "stock_date", "sku", "qty_each")
