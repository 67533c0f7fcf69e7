"""CSV export plans for the warehouse. Results are read back from the exported files."""

import math
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rowferry.operators import export
from rowferry.operators.archiving import archive_months
from rowferry.operators.decoding import add_raw_fields
from rowferry.operators.restore import restore_csv
from rowferry.plans.extracts import NEW_ACCOUNTS_WITH_POSTS, recent_rows
from rowferry.plans.rehearsal import Sandbox, stopping_at
from rowferry.plans.warehouse import (
    ACTIVE_ACCOUNTS,
    DAILY_HISTORY_RULES,
    RUN_TIME,
    build_posts_authors_join_clause,
)
from rowferry.runtime.files import Location
from rowferry.runtime.frames import exprs, create_local_df
from rowferry.runtime.numbering import add_row_numbers
from rowferry.sources.csv_reader import read_records
from rowferry.streaming.export import export_stream
from rowferry.streaming.restore import restore_file_stream

BACKUP_TABLES = (
    "inbound_lines",
    "stock_history",
    "sku_warehouse",
    "pack_details",
    "app_users",
    "posts",
)

# The last sort key avoids skew by letting duplicate posts span tasks. Output order is unaffected.
NEWEST_ACCOUNTS_FIRST = f"""{NEW_ACCOUNTS_WITH_POSTS}
    ORDER BY u.created_at DESC, u.id, p.created_at, p.title, spark_partition_id()
"""

_FOLDER_NAME_EXPR = "split_part(file_id, '/', -2)"


def csv_export(
    spark: SparkSession, folder: str, query: str = ACTIVE_ACCOUNTS
) -> DataFrame:
    """Export a query result to CSV and return each record with its file header."""
    sandbox = Sandbox(spark, folder)
    report = export.export_query(sandbox.source, query, sandbox.folder)
    records = _read_exported_records(spark, report.output)
    return records.selectExpr("text AS record", "header_line AS header")


def csv_export_chunked(
    spark: SparkSession, folder: str, chunk_rows: int = export.DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Export the inbound lines in chunks and return each record with its file name."""
    sandbox = Sandbox(spark, folder)
    query = "SELECT * FROM inbound_lines"
    report = export.export_query(
        sandbox.source, query, sandbox.folder, chunk_rows=chunk_rows
    )
    records = _read_exported_records(spark, report.output)
    return records.selectExpr(
        "substring_index(file_id, '/', -1) AS file_name", "text AS record"
    )


def ordered_export(
    spark: SparkSession, folder: str, query: str | None = None
) -> DataFrame:
    """Export a sorted query result and return its records, numbered by file name and line."""
    sandbox = Sandbox(spark, folder)
    query = query or NEWEST_ACCOUNTS_FIRST.format(
        build_posts_authors_join_clause(sandbox.source)
    )
    report = export.export_query(
        sandbox.source, query, sandbox.folder, allow_empty=True
    )
    records = _read_exported_records(spark, report.output).select(
        "file_id", "line_no", "text"
    )
    numbered_df = add_row_numbers(records, "record_no", ["file_id", "line_no"])
    return numbered_df.selectExpr("record_no", "text AS record")


def recent_rows_export(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME, days: int = 30
) -> DataFrame:
    """Export accounts with a login in the last ``days`` days and return each record with its id."""
    output = Sandbox(spark, folder).folder / "recent_logins"
    export.export_rows(
        recent_rows(spark, folder, run_time, days), output, allow_empty=True
    )
    records = add_raw_fields(read_records(spark, [output], plain=True), "id")
    return records.selectExpr("bigint(id) AS id", "text AS record")


def backup_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Back up ``BACKUP_TABLES`` in one run and return each header, record count and byte size."""
    sandbox = Sandbox(spark, folder)
    reports = export.backup_tables(
        sandbox.source, BACKUP_TABLES, sandbox.folder / "backup"
    )
    return create_local_df(
        spark,
        [
            (name, report.header, report.rows, report.data_bytes)
            for name, report in reports.items()
        ],
        "table_name string, header string, records bigint, data_bytes bigint",
    )


def csv_export_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Export the stock history by day across a restart and return daily record and byte counts."""
    sandbox = Sandbox(spark, folder)
    columns = ("id", "warehouse_id", "sku", "qty_each", "stock_date", "note_text")
    history = sandbox.source.read("stock_history").select(*columns)
    output = sandbox.folder / "history"
    first_batch_days = math.ceil(
        history.selectExpr("date(stock_date)").distinct().count() / 2
    )
    with stopping_at(step=first_batch_days + 1) as crash_hook:
        export.export_by_day(
            history, "stock_date", output, waves=2, after_day=crash_hook
        )
    export.export_by_day(history, "stock_date", output, waves=2)
    return (
        _read_exported_records(spark, output)
        .groupBy(expr(f"date({_FOLDER_NAME_EXPR}) AS stock_day"))
        .agg(*exprs("count(*) AS records", "sum(octet_length(text) + 1) AS data_bytes"))
    )


def csv_export_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Export a posts stream by month across a restart and return each record with its month."""
    sandbox = Sandbox(spark, folder)
    output = sandbox.folder / "posts"
    for posts_stream in sandbox.arrivals("posts"):
        export_stream(posts_stream, "created_at", output, sandbox.folder / "checkpoint")
    records = _read_exported_records(spark, output)
    return records.selectExpr(f"{_FOLDER_NAME_EXPR} AS backup_month", "text AS record")


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inbound lines after a CSV round trip, covering multiline notes."""
    return _round_trip_table(spark, folder, "inbound_lines")


def csv_round_trip_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SKU master after a CSV round trip, covering JSON, binary, dates and numbers."""
    return _round_trip_table(spark, folder, "sku_master")


def csv_restore_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Restore a table from a backup folder that receives new files between two streaming runs.

    The posts replica is exported before the first run, and the source posts before the second.
    """
    sandbox = Sandbox(spark, folder)
    table = sandbox.empty_like("posts")
    rejects = sandbox.rejects()
    backup_dir = sandbox.folder / "backups"
    checkpoint = sandbox.folder / "checkpoint"
    for table_name in ("posts_replica", "posts"):
        export.export_rows(
            sandbox.source.read(table_name), backup_dir / table_name, allow_empty=True
        )
        restore_file_stream(spark, backup_dir, table, rejects, checkpoint)
    return table.read()


def stock_history_archive(
    spark: SparkSession, folder: str, before: date = date(2025, 11, 1)
) -> DataFrame:
    """Archive past months of stock history to CSV across a restart and report each row's location."""
    sandbox = Sandbox(spark, folder)
    history = sandbox.copy_of("stock_history", rules=DAILY_HISTORY_RULES)
    output = sandbox.folder / "archive"
    with stopping_at(step=1) as crash_hook:
        archive_months(
            history, "stock_date", output, before=before, after_writing=crash_hook
        )
    archive_months(history, "stock_date", output, before=before)
    archived_df = add_raw_fields(
        read_records(spark, [output], plain=True), "id"
    ).selectExpr(
        "bigint(id) AS id",
        f"{_FOLDER_NAME_EXPR} AS stock_month",
        "'archive' AS place",
        "text AS record",
    )
    month_expr = "substr(string(stock_date), 1, 7)"
    return archived_df.union(
        history.read().selectExpr("id", month_expr, "'table'", "string(NULL)")
    )


def _round_trip_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    sandbox = Sandbox(spark, folder)
    source_df = sandbox.source.read(table_name)
    table = sandbox.target.create(table_name, source_df.schema)
    backup_dir = sandbox.folder / "backup"
    rows_per_file = min(export.DEFAULT_CHUNK_ROWS, max(source_df.count() // 2, 1))
    export.export_rows(
        source_df, backup_dir, rows_per_file=rows_per_file, allow_empty=True
    )
    restore_csv(backup_dir, sandbox.target, table_name)
    return table.read()


def _read_exported_records(spark: SparkSession, output: Location) -> DataFrame:
    return read_records(spark, [output], plain=True).filter("line_no > 1")
