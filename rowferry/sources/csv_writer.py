"""Write DataFrames as CSV backup files, each with a header row.

Spark's writers do not give the needed control over headers and file names, so tasks write the
encoded records directly. File names are derived from the partition ID and file index, so they sort
in row order and stay the same on task retry. Both writers populate a new folder, which the caller
then moves into place as a unit.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, concat, lit

from rowferry.functions.csv_text import encode_record, header_line
from rowferry.runtime.files import HadoopPath, is_hidden
from rowferry.runtime.frames import create_local_df
from rowferry.runtime.task_files import create_file, list_files, move_files


@dataclass(frozen=True)
class CsvWriteStats:
    """Row count, file count and total size of a set of CSV files."""

    rows: int
    files: int
    total_bytes: int


def write_parts(
    df: DataFrame, output_dir: HadoopPath, rows_per_file: int, time_zone: str
) -> CsvWriteStats:
    """Write CSV part files in the existing row order, without a shuffle."""
    output_dir.make_folder()
    record_expr = encode_record(df.schema, time_zone)
    records_df = df.selectExpr("'part' AS stem", f"{record_expr} AS record")
    return _write(records_df, header_line(df.schema), output_dir.uri, rows_per_file)


def write_parts_by_period(
    df: DataFrame,
    period_expr: str,
    row_counts: Mapping[str, int],
    output_dir: HadoopPath,
    rows_per_file: int,
    time_zone: str,
    prefix: str = "part",
) -> None:
    """Write one folder of part files per period, such as a day; see ``list_period_folders``.

    To handle skew, each period gets a contiguous range of row offsets, and the full range is split
    into equal-sized partitions. A small period becomes one file and a large one spans many tasks.

    Args:
        period_expr: SQL expression for a row's period name. Must never evaluate to null.
        row_counts: Row count for each period to write. Its size is bounded by the number of
            calendar periods.
    """
    spark = df.sparkSession
    total_rows = sum(row_counts.values())
    num_tasks = max(
        math.ceil(total_rows / rows_per_file),
        min(len(row_counts), spark.sparkContext.defaultParallelism),
    )
    offsets_df = create_local_df(
        spark,
        zip(
            row_counts, row_counts.values(), accumulate(row_counts.values(), initial=0)
        ),
        "period string, size bigint, start bigint",
    )
    # Salt the hash with the input partition ID to spread duplicate records across tasks.
    offset_expr = "start + pmod(xxhash64(record, input_partition), size)"
    records_df = (
        df.selectExpr(
            f"{period_expr} AS period",
            f"{encode_record(df.schema, time_zone)} AS record",
            "spark_partition_id() AS input_partition",
        )
        .join(broadcast(offsets_df), "period")
        .selectExpr(
            "period",
            "record",
            f"int(({offset_expr}) DIV {math.ceil(total_rows / num_tasks)}) AS task",
        )
        .repartitionById(num_tasks, "task")
        .sortWithinPartitions("period")
        .select(concat("period", lit(f"/{prefix}")).alias("stem"), "record")
    )
    for period in row_counts:
        (output_dir / period).make_folder()
    _write(records_df, header_line(df.schema), output_dir.uri, rows_per_file)


def list_period_folders(folder: HadoopPath) -> dict[str, HadoopPath]:
    """Return the folders created by ``write_parts_by_period``, keyed and sorted by period."""
    return {
        name: folder / name for name in sorted(folder.listing()) if not is_hidden(name)
    }


def move_parts(source: HadoopPath, destination: HadoopPath) -> None:
    """Move part files into another folder on the executors. A retry moves only remaining files."""
    files_df = list_files(source.spark, [source.uri]).filter("endswith(name, '.csv')")
    move_files(files_df, source, destination)


def _write(
    records_df: DataFrame, header: str, output_uri: str, rows_per_file: int
) -> CsvWriteStats:
    """Write each ``record`` to a file named by its ``stem``. A stem's rows must be contiguous."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        num_rows = 0
        num_files = 0
        num_bytes = 0
        for (stem, file_index), chunks in groupby(
            _split_batches_by_file(batches, rows_per_file), itemgetter(0)
        ):
            with create_file(
                f"{output_uri}/{stem}-{partition_id:07}-{file_index:07}.csv"
            ) as file:
                num_files, num_bytes = num_files + 1, num_bytes + file.write(
                    f"{header}\n".encode()
                )
                for _, chunk in chunks:
                    (text,) = pc.binary_join(
                        pa.ListArray.from_arrays([0, len(chunk)], chunk), "\n"
                    )
                    num_bytes += file.write(text.as_buffer()) + file.write(b"\n")
                    num_rows += len(chunk)
        yield pa.record_batch(
            {"rows": [num_rows], "files": [num_files], "bytes": [num_bytes]}
        )

    stats_df = records_df.mapInArrow(
        write_partition, "rows bigint, files bigint, bytes bigint"
    )
    return CsvWriteStats(*map(sum, zip((0, 0, 0), *stats_df.collect(), strict=True)))


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch], rows_per_file: int
) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    """Yield chunks of records, each keyed by the stem and index of its output file."""
    rows_by_stem = Counter()
    for batch in batches:
        stem_runs = pc.run_end_encode(batch["stem"])
        start = 0
        for stem, stop in zip(
            stem_runs.values.to_pylist(), stem_runs.run_ends.to_pylist(), strict=True
        ):
            while start < stop:
                file_index, rows_in_file = divmod(rows_by_stem[stem], rows_per_file)
                chunk_size = min(stop - start, rows_per_file - rows_in_file)
                yield (stem, file_index), batch["record"].slice(start, chunk_size)
                rows_by_stem[stem] += chunk_size
                start += chunk_size
