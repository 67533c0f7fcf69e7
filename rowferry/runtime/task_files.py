"""Executor-side file I/O, for file names and layouts that Spark's data sources do not support.

Python workers cannot access the JVM, so these helpers use PyArrow filesystems. Locations are URIs,
as returned by ``HadoopPath.uri`` and Spark's ``_metadata.file_path``.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowferry.runtime.files import HadoopPath, is_hidden
from rowferry.runtime.frames import create_local_df


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to its filesystem and the path within it."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads, without decompressing it."""
    filesystem, path = locate(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that task retries never expose partial output.

    A lost executor leaves at most a hidden temporary file behind.
    """
    filesystem, path = locate(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            yield stream
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows on executors. Each input row describes a file or part of one."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for results in batched(func(row), 4096):
                    yield pa.RecordBatch.from_pylist(list(results), arrow_schema)

    return df.mapInArrow(map_batches, spark_schema)


def list_files(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Recursively list the ``uri``, relative ``name`` and ``size`` of each file under the URIs.

    The listing runs on executors and skips hidden directories.
    """

    def walk(location: dict) -> Iterator[dict]:
        filesystem, root = locate(location["uri"])
        stack = [filesystem.get_file_info(root)]
        while stack:
            entry = stack.pop()
            relative_path = entry.path.removeprefix(root)
            if entry.is_file:
                name = relative_path.removeprefix("/") or entry.base_name
                yield {
                    "uri": location["uri"] + quote(relative_path),
                    "name": name,
                    "size": entry.size,
                }
            elif not (relative_path and is_hidden(entry.base_name)):
                stack += filesystem.get_file_info(
                    fs.FileSelector(entry.path, allow_not_found=True)
                )

    locations_df = create_local_df(spark, zip(uris), "uri string")
    return flat_map_rows(locations_df, walk, "uri string, name string, size bigint")


def move_files(
    files_df: DataFrame, source: HadoopPath, destination: HadoopPath
) -> None:
    """Move files by their relative ``name`` on executors, skipping any that no longer exist."""
    source_uri = source.uri
    destination_uri = destination.uri

    def move_file(file: dict) -> Iterable[dict]:
        filesystem, source_path = locate(f"{source_uri}/{quote(file['name'])}")
        _, destination_path = locate(f"{destination_uri}/{quote(file['name'])}")
        if filesystem.get_file_info(source_path).is_file:
            filesystem.create_dir(posixpath.dirname(destination_path))
            filesystem.move(source_path, destination_path)
        return ()

    partitioned_df = files_df.select("name").repartition(
        source.spark.sparkContext.defaultParallelism, "name"
    )
    flat_map_rows(partitioned_df, move_file, "name string").collect()
