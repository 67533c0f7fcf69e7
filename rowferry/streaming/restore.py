"""Streaming restore of large CSV backups into a table that may already contain rows."""

from pyspark.sql import DataFrame, SparkSession

from rowferry.functions.coercion import DEFAULT_DATE_OPTIONS, DateReading
from rowferry.operators.restore import BATCH_BYTES, restore_batches, restore_idempotent
from rowferry.runtime.files import Location, HadoopPath
from rowferry.runtime.frames import run_concurrently
from rowferry.runtime.joins import join_lookup
from rowferry.runtime.scratch import ScratchDir
from rowferry.sources.csv_reader import CsvFiles
from rowferry.sources.csv_records import extract_headers, join_headers
from rowferry.sources.folder import FolderEndpoint
from rowferry.sources.table import Table
from rowferry.streaming.runner import StreamReport, run_available_now

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def restore_file_stream(
    spark: SparkSession,
    input_dir: Location,
    table: Table,
    rejects_table: Table,
    checkpoint: Location,
    *,
    files_per_batch: int = 1000,
    multiline: bool = True,
    dates: DateReading = DEFAULT_DATE_OPTIONS,
    every: str | None = None,
) -> StreamReport:
    """Restore each new CSV file under ``input_dir`` exactly once, splitting very large files."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files_df = reader.load(
        str(input_dir), maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> int:
        paths = [path for (path,) in batch_df.collect()]
        if not paths:
            return 0
        with ScratchDir.temporary(spark) as scratch:
            csv_files = CsvFiles(spark, paths, multiline=multiline, scratch=scratch)
            commits = restore_batches(
                csv_files, BATCH_BYTES, table, rejects_table, dates, load_id
            )
            return sum(inserted_count for inserted_count, _ in commits)

    return run_available_now(
        files_df.select("path"), checkpoint, write_batch, every=every
    )


def restore_line_stream(
    lines_df: DataFrame,
    table: Table,
    rejects_table: Table,
    checkpoint: Location,
    *,
    dates: DateReading = DEFAULT_DATE_OPTIONS,
    every: str | None = None,
    final: bool = False,
) -> StreamReport:
    """Restore a stream of ``file_id``, ``line_no`` and ``line_text``, one record per line.

    Lines may arrive out of order. Lines that arrive before their file's header are buffered in a
    state table under the checkpoint, loaded with the batch that contains the header, and then
    deleted from the buffer. The state a batch reads is therefore limited to one header per file
    plus the pending lines.

    Args:
        final: No more input is expected, so write any pending lines to ``rejects_table``.
    """
    spark = lines_df.sparkSession
    state_endpoint = FolderEndpoint(spark, HadoopPath.at(spark, checkpoint) / "state")
    headers_table = state_endpoint.table_or_create("header_lines", lines_df.schema)
    pending_table = state_endpoint.table_or_create("waiting_lines", lines_df.schema)

    def write_batch(batch_df: DataFrame, load_id: str) -> int:
        new_headers_df = batch_df.filter("line_no = 1")
        headers_df = extract_headers(
            new_headers_df.unionByName(headers_table.read_except([load_id]))
        )
        headerless_df = join_lookup(batch_df, headers_df, ["file_id"], "left_anti")
        ready_files_df = new_headers_df.select("file_id")
        ready_lines_df = join_lookup(
            pending_table.read_except([load_id]),
            ready_files_df,
            ["file_id"],
            "left_semi",
        )
        records_df = join_headers(
            batch_df.unionByName(ready_lines_df), headers_df, "inner"
        )
        (inserted_count, _), *_ = run_concurrently(
            spark,
            lambda: restore_idempotent(
                records_df, table, rejects_table, dates, load_id
            ),
            lambda: headers_table.append(new_headers_df, load=load_id),
            lambda: pending_table.append(headerless_df, load=load_id),
        )
        # Delete last, so a batch replayed after this point finds its loads already committed.
        pending_table.delete_matching(ready_files_df)
        return inserted_count

    report = run_available_now(lines_df, checkpoint, write_batch, every=every)
    if final and (load_ids := pending_table.loads()):
        reason_exprs = ("'refused' AS reason", "'no_header' AS detail")
        rejected_df = pending_table.read().selectExpr(
            "file_id", "line_no", *reason_exprs, "line_text AS text"
        )
        rejects_table.append(rejected_df, load=f"{load_ids[-1]}-headerless")
    return report
