"""Write backups stored in tables out to files, either one file per row or one file from blocks."""

from collections.abc import Iterable, Iterator
from itertools import accumulate
from pathlib import Path
from shutil import copyfileobj

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from rowferry.runtime.balance import estimate_task_count
from rowferry.runtime.files import Location, HadoopPath, create_output_folder
from rowferry.runtime.frames import create_local_df
from rowferry.runtime.task_files import create_file, flat_map_rows, locate, open_file

_COPY_BUFFER_BYTES = 2**22


def unpack_archive(files_df: DataFrame, destination: Location) -> int:
    """Write each row's ``content`` to ``<file_id>-<file_name>`` in a new directory.

    Return the file count. Task retries are idempotent: they write the same bytes to the same paths.
    """
    uri = create_output_folder(files_df.sparkSession, destination).uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = locate(uri)
        for batch in batches:
            for name, content in zip(
                batch["name"].to_pylist(), batch["content"], strict=True
            ):
                with filesystem.open_output_stream(
                    f"{root}/{name}", compression=None
                ) as stream:
                    stream.write(content.as_buffer())
            yield pa.record_batch({"files": [batch.num_rows]})

    # Force a .csv extension so that Spark does not treat a file as compressed or partially copied.
    stem_expr = (
        r"left(regexp_replace(concat(file_id, '-', file_name), r'[^\w.-]', '_'), 200)"
    )
    name_expr = f"IF(endswith({stem_expr}, '.csv'), {stem_expr}, concat({stem_expr}, '.csv')) AS name"
    counts_df = files_df.selectExpr(name_expr, "content").mapInArrow(
        write_files, "files bigint"
    )
    return counts_df.selectExpr("coalesce(sum(files), 0)").first()[0]


def assemble_file(blocks_df: DataFrame, destination: Location) -> int:
    """Concatenate ``block_text`` in ``block_no`` order into a new file and return its size in bytes.

    Tasks first write sorted part files. On a mounted filesystem, the parts are then copied to their
    offsets in parallel. Other storage allows only one writer per file, so a single task copies the
    parts sequentially.
    """
    output_path = HadoopPath.at(blocks_df.sparkSession, destination)
    with output_path.parent.temporary_child() as staging:
        staging.make_folder()
        staging_uri = staging.uri
        merged_uri = (staging / "whole").uri

        def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part_uri = f"{staging_uri}/{TaskContext.get().partitionId():09}"
            with create_file(part_uri) as stream:
                texts = (text for batch in batches for text in batch["block_text"])
                size = sum(stream.write(text.as_buffer()) for text in texts)
            yield pa.record_batch({"part": [part_uri], "size": [size]})

        num_partitions = estimate_task_count(blocks_df)
        sorted_df = blocks_df.repartitionByRange(
            num_partitions, "block_no"
        ).sortWithinPartitions("block_no")
        part_sizes = dict(
            sorted(
                sorted_df.mapInArrow(write_part, "part string, size bigint").collect()
            )
        )
        _concatenate_parts(blocks_df.sparkSession, part_sizes, merged_uri)
        (staging / "whole").move_to(output_path)
    return sum(part_sizes.values())


def _concatenate_parts(
    spark: SparkSession, part_sizes: dict[str, int], merged_uri: str
) -> None:
    def copy_to_offset(row: dict) -> Iterable[dict]:
        with open(locate(merged_uri)[1], "r+b") as stream, open_file(
            row["part"]
        ) as part:
            stream.seek(row["offset"])
            copyfileobj(part, stream, _COPY_BUFFER_BYTES)
        return ()

    def copy_sequentially(_: dict) -> Iterable[dict]:
        with create_file(merged_uri) as stream:
            for part_uri in part_sizes:
                with open_file(part_uri) as part:
                    copyfileobj(part, stream, _COPY_BUFFER_BYTES)
        return ()

    if merged_uri.startswith("file:"):
        Path(locate(merged_uri)[1]).touch()
        offsets = accumulate(part_sizes.values(), initial=0)
        parts_df = create_local_df(
            spark, zip(part_sizes, offsets), "part string, offset bigint"
        )
        flat_map_rows(
            parts_df.repartition(max(len(part_sizes), 1)), copy_to_offset, "part string"
        ).collect()
    else:
        flat_map_rows(spark.range(1), copy_sequentially, "part string").collect()
