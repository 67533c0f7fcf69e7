"""Streaming backup of an append-only table to CSV, partitioned by month."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowferry.functions.dates import UTC, format_backup_timestamp
from rowferry.functions.sql_text import quoted
from rowferry.operators.export import MAX_CHUNK_ROWS, UNKNOWN_PERIOD
from rowferry.runtime.files import Location, HadoopPath
from rowferry.sources.csv_writer import move_parts, write_parts_by_period
from rowferry.streaming.runner import StreamReport, run_available_now

_BATCHES_DIR = "_batches"


def export_stream(
    rows: DataFrame,
    time_column: str,
    output_path: Location,
    checkpoint: Location,
    *,
    time_zone: str = UTC,
    every: str | None = None,
) -> StreamReport:
    """Write each row exactly once to ``<output_path>/<yyyy-MM>``, or ``unknown`` if its time is null.

    Each micro-batch is fully staged and committed with a single rename before its files are moved
    to the monthly directories. Replaying a committed batch only moves the remaining files.
    """
    output_dir = HadoopPath.at(rows.sparkSession, output_path)
    output_dir.make_folder()
    timestamp_expr = format_backup_timestamp(
        quoted(time_column), rows.schema[time_column].dataType, time_zone
    )
    month_expr = f"coalesce(substr({timestamp_expr}, 1, 7), '{UNKNOWN_PERIOD}')"

    def write_batch(batch_df: DataFrame, load_id: str) -> int:
        commit_dir = output_dir / _BATCHES_DIR / load_id
        counts_by_month = {}
        if not commit_dir.exists():
            counts_by_month = dict(batch_df.groupBy(expr(month_expr)).count().collect())
        if counts_by_month:
            with output_dir.temporary_child() as staging_dir:
                write_parts_by_period(
                    batch_df,
                    month_expr,
                    counts_by_month,
                    staging_dir,
                    MAX_CHUNK_ROWS,
                    time_zone,
                    prefix=load_id,
                )
                staging_dir.move_to(commit_dir)
        move_parts(commit_dir, output_dir)
        return sum(counts_by_month.values())

    return run_available_now(rows, checkpoint, write_batch, every=every)
