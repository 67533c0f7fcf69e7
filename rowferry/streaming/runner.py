"""Helpers for running checkpointed micro-batch streaming queries."""

import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowferry.runtime.files import Location, HadoopPath

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamReport:
    """Write metrics for one run of a streaming query."""

    batches: int
    rows: int
    seconds: float

    @property
    def rows_per_second(self) -> int:
        return round(self.rows / self.seconds)


def read_parquet_stream(
    spark: SparkSession, input_dir: Location, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files under a directory, such as an append-only table."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(str(input_dir), recursiveFileLookup=True)


def run_available_now(
    stream_df: DataFrame,
    checkpoint: Location,
    write_batch: Callable[[DataFrame, str], int],
    *,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamReport:
    """Process all data that has arrived since the last run with this checkpoint, then stop.

    Args:
        write_batch: Writes a micro-batch under a load ID and returns the number of rows written.
            Must be idempotent: after a crash Spark replays the same batch with the same load ID.
        every: A trigger interval such as ``1 minute``. If set, the query polls for new input at
            that interval and this call blocks until the query is stopped.
    """
    checkpoint_dir = HadoopPath.at(stream_df.sparkSession, checkpoint)
    stream_name = _get_stream_name(checkpoint_dir)
    row_counts = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        row_counts.append(write_batch(batch_df, f"{stream_name}-{batch_id:09}"))

    start_time = time.monotonic()
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
        .start(
            outputMode=output_mode, checkpointLocation=str(checkpoint_dir / "progress")
        )
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    report = StreamReport(
        len(row_counts), sum(row_counts), time.monotonic() - start_time
    )
    log.info("%s at %d rows/s", report, report.rows_per_second)
    return report


def _get_stream_name(checkpoint_dir: HadoopPath) -> str:
    """Get or create a unique name stored in the checkpoint, so load IDs never collide across streams."""
    name_file = checkpoint_dir / "stream_name"
    if not name_file.exists():
        name_file.write_text(f"stream-{uuid.uuid4().hex}")
    return name_file.read_text()
