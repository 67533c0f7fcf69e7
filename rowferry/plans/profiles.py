"""Size estimation and data profiling for warehouse tables before a transfer."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rowferry.operators import estimate, profile
from rowferry.operators.copying import create_from_rows
from rowferry.plans.rehearsal import Sandbox
from rowferry.plans.warehouse import read_table, read_tables, warehouse
from rowferry.runtime.frames import union_table_reports


def export_estimate(
    spark: SparkSession, folder: str, query: str = "SELECT * FROM app_users ORDER BY id"
) -> DataFrame:
    """Estimate the size and duration of exporting a query result."""
    return estimate.estimate_export(warehouse(spark, folder).query(query))


def export_size_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the CSV size of each large table without exporting it."""
    table_names = ("inbound_lines", "stock_history", "app_users", "posts")
    return _profile_tables(spark, folder, estimate.measure_export, *table_names)


def export_size_model(spark: SparkSession, folder: str) -> DataFrame:
    """Regress CSV size on JSON length for accounts and posts, and store the coefficients."""
    target = Sandbox(spark, folder).target
    models = _profile_tables(
        spark, folder, estimate.fit_size_model, "app_users", "posts"
    )
    return target.read(create_from_rows(models, target, "export_size_models").table)


def export_split_points(
    spark: SparkSession, folder: str, num_ranges: int = 16
) -> DataFrame:
    """Return ``add_time`` boundaries that split the inbound lines into nearly equal ranges."""
    split_points = profile.compute_split_points(
        read_table(spark, folder, "inbound_lines"), "add_time", num_ranges
    )
    return split_points.withColumnRenamed("split_value", "split_time")


def column_fit_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count inbound line and stock history values that would overflow the default column types."""
    return _profile_tables(
        spark, folder, profile.column_fit, "inbound_lines", "stock_history"
    )


def key_candidates_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return null and distinct counts for inbound lines and posts, to choose sync or split keys."""
    return _profile_tables(
        spark, folder, profile.key_candidates, "inbound_lines", "posts"
    )


def csv_round_trip_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count inbound line and account values that a CSV round trip would change."""
    return _profile_tables(
        spark, folder, profile.backup_losses, "inbound_lines", "app_users"
    )


def date_format_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the expiry date formats used by each customer."""
    lines = read_table(spark, folder, "inbound_lines")
    return profile.profile_date_formats(lines, "expiry_text", sender="customer_id")


def _profile_tables(
    spark: SparkSession,
    folder: str,
    profile_fn: Callable[[DataFrame], DataFrame],
    *table_names: str
) -> DataFrame:
    tables = read_tables(spark, folder, *table_names)
    return union_table_reports({name: profile_fn(df) for name, df in tables.items()})
