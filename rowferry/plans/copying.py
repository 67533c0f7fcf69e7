"""Plans that copy warehouse tables and query results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rowferry.cli import run_command
from rowferry.errors import NotNullViolation
from rowferry.operators import constraints, copying
from rowferry.plans.rehearsal import Sandbox
from rowferry.plans.warehouse import (
    ACCOUNT_RULES,
    ACTIVE_ACCOUNTS,
    RUN_TIME,
    build_posts_authors_join_clause,
)
from rowferry.runtime.frames import exprs, create_local_df, map_concurrently
from rowferry.sources.folder import FolderEndpoint
from rowferry.sources.rules import ForeignKey, TableRules
from rowferry.sources.settings import SOURCE, TARGET

POSTS_OF_ACTIVE_ACCOUNTS = """
    SELECT p.created_at, p.title, p.user_id
    FROM {}
    WHERE u.active = 1
"""
RECENT_POST_PREDICATE = "created_at >= '2025-10-01 00:00:00'"

POST_RULES = TableRules(
    foreign_keys=(ForeignKey(("user_id",), "app_users", ("id",)),),
    time_defaults=("created_at",),
)

# Covers every table command, including both valid invocations and ones that must fail.
COMMAND_SESSION = (
    ("copy-data", "app_users", "a"),
    ("copy-structure", "APP_USERS", "a"),
    ("copy-data", "app_users", "a", "all"),
    ("copy-data", "app_users", "a"),
    ("copy-table", "app_users", "A"),
    ("copy-table", "posts", "b"),
    ("custom-query", "DELETE FROM posts", "c"),
    ("custom-query", "select * from posts", "posts"),
    ("sync-table", "app_users"),
    ("sync-table", "nothing"),
    ("drop-table", "b"),
)


def copy_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Clone the stock history schema and return one row of metadata per column of the clone."""
    sandbox = Sandbox(spark, folder)
    clone = copying.copy_structure(
        sandbox.source.table("STOCK_HISTORY"), sandbox.target, "history_clone"
    )
    (index,) = clone.rules.indexes
    index_ordinals = {name: ordinal for ordinal, name in enumerate(index.columns, 1)}
    column_metadata = [
        (
            column.name,
            ordinal,
            column.dataType.simpleString(),
            column.name in clone.rules.primary_key,
            index_ordinals.get(column.name),
        )
        for ordinal, column in enumerate(clone.schema, 1)
    ]
    return create_local_df(
        spark,
        column_metadata,
        "column_name string, ordinal int, data_type string, in_primary_key boolean, "
        "index_ordinal int",
    ).selectExpr("*", f"{clone.count()}L AS target_rows")


def copy_data(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the inbound lines twice; the second copy is skipped because the target is populated."""
    sandbox = Sandbox(spark, folder)
    lines = sandbox.source.table("inbound_lines")
    target = sandbox.target.create(lines.name, lines.schema)
    copying.copy_data(lines, target)
    copying.copy_data(lines, target)
    return target.read()


def copy_data_limited(spark: SparkSession, folder: str, limit: int = 1000) -> DataFrame:
    """Copy a sample of up to ``limit`` accounts, taking those with the lowest ids."""
    sandbox = Sandbox(spark, folder)
    accounts = sandbox.source.table("app_users")
    target = sandbox.target.create(accounts.name, accounts.schema, ACCOUNT_RULES)
    copying.copy_data(accounts, target, limit)
    return target.read()


def copy_table(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the stock history to a new table, preserving its primary key."""
    sandbox = Sandbox(spark, folder)
    report = copying.copy_table(
        sandbox.source.table("stock_history"), sandbox.target, "stock_history_copy"
    )
    return sandbox.target.read(report.table)


def copy_all_or_nothing(spark: SparkSession, folder: str) -> DataFrame:
    """Load all inbound lines, and only the valid ones, under NOT NULL; return one row per load."""
    sandbox = Sandbox(spark, folder)
    lines = sandbox.source.read("inbound_lines")
    rules = TableRules(not_null=("sortir_id", "sortir_line_id", "sku", "qty"))
    loads = {"all_rows": lines, "complete_rows": lines.dropna(subset=rules.not_null)}

    def try_load(name: str) -> tuple[str, int, int, bool, int]:
        table = sandbox.target.create(name, lines.schema, rules)
        try:
            input_count, violation_count, committed = table.append(loads[name]), 0, True
        except NotNullViolation as error:
            input_count, violation_count, committed = (
                error.offered_rows,
                error.violating_rows,
                False,
            )
        return name, input_count, violation_count, committed, table.count()

    return create_local_df(
        spark,
        map_concurrently(spark, try_load, loads),
        "load_name string, offered_rows bigint, violating_rows bigint, committed boolean, "
        "target_rows bigint",
    )


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Append four account columns, reordered with upper-case names, to a table with defaults."""
    sandbox = Sandbox(spark, folder)
    rules = TableRules(defaults={"active": 0, "email": "unknown"})
    table = sandbox.copy_of("users_replica", rules=rules)
    select_exprs = (
        f"{name} AS {name.upper()}" for name in ("email", "created_at", "id", "name")
    )
    copying.append_rows(
        sandbox.source.read("app_users").selectExpr(*select_exprs), table
    )
    return table.read()


def query_to_table(
    spark: SparkSession, folder: str, query: str = ACTIVE_ACCOUNTS
) -> DataFrame:
    """Write a query result to a new table. No table is created if the result is empty."""
    sandbox = Sandbox(spark, folder)
    report = copying.query_to_table(
        sandbox.source, query, sandbox.target, "active_users"
    )
    return (
        sandbox.target.read(report.table)
        if report.copied_rows
        else sandbox.source.query(query)
    )


def query_append_to_table(
    spark: SparkSession, folder: str, query: str | None = None
) -> DataFrame:
    """Append a query result to the posts replica by column name, and return the replica."""
    sandbox = Sandbox(spark, folder)
    posts = sandbox.replica_of("posts")
    query = query or POSTS_OF_ACTIVE_ACCOUNTS.format(
        build_posts_authors_join_clause(sandbox.source, RECENT_POST_PREDICATE)
    )
    copying.query_to_table(sandbox.source, query, sandbox.target, posts.name)
    return posts.read()


def copy_related_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the active accounts and only their posts, then count the copied posts per account."""
    sandbox = Sandbox(spark, folder)
    accounts_report, posts_report = copying.copy_related_rows(
        sandbox.source.query(ACTIVE_ACCOUNTS),
        sandbox.source.read("posts"),
        sandbox.target,
        parent_name="active_users",
        child_name="active_posts",
        parent_key="id",
        child_key="user_id",
    )
    post_stats = (
        sandbox.target.read(posts_report.table)
        .groupBy(expr("user_id AS id"))
        .agg(*exprs("count(*) AS post_rows", "max(created_at) AS last_post_at"))
    )
    return (
        sandbox.target.read(accounts_report.table)
        .join(post_stats, "id", "full")
        .selectExpr(
            "id", "username", "coalesce(post_rows, 0) AS post_rows", "last_post_at"
        )
    )


def copy_with_constraints(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Copy accounts and posts with a foreign key and timestamp default; return post outcomes."""
    rules_by_table = {"app_users": ACCOUNT_RULES, "posts": POST_RULES}
    source = FolderEndpoint(spark, folder, read_only=True, rules=rules_by_table)
    target = Sandbox(spark, folder).target
    accounts, posts = constraints.copy_structures(
        source, target, ["posts", "app_users"]
    )

    target.clock = lambda: run_time
    copying.copy_data(source.table(accounts.name), accounts)
    source_posts = source.read(posts.name)
    constraints.load_with_constraints(
        source_posts, posts, "orphans", default_if_null=["created_at"]
    )
    orphans = target.read("orphans").selectExpr(
        *source_posts.columns, "'orphan' AS outcome"
    )
    return posts.read().selectExpr("*", "'stored' AS outcome").union(orphans)


def run_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``COMMAND_SESSION`` through the CLI; return each step's exit code and rows written."""
    sandbox = Sandbox(spark, folder)
    sandbox.replica_of("posts")
    environ = {SOURCE: folder, TARGET: str(sandbox.target)}
    results = (run_command(command, environ, spark) for command in COMMAND_SESSION)
    steps = [
        (step, result.exit_code, result.written_rows)
        for step, result in enumerate(results, 1)
    ]
    return create_local_df(spark, steps, "step int, exit_code int, written_rows bigint")
