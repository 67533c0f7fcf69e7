"""Spark session configuration for the CLI. Library callers supply their own session."""

from pyspark.sql import SparkSession

# ANSI mode fails the load on a value that does not fit its column type, instead of producing null.
# Adaptive query execution splits skewed join partitions and coalesces small ones.
SESSION_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def create_session_builder(app_name: str = "rowferry") -> SparkSession.Builder:
    """Return a session builder configured with the settings that the jobs expect."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where tasks share the driver's JVM and disks."""
    return spark.sparkContext.master.partition("[")[0] == "local"
