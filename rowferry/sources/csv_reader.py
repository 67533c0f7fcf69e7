"""Read CSV backups from storage into a records DataFrame (see ``csv_records``)."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rowferry.errors import BackupNotFound
from rowferry.functions.sql_text import is_in
from rowferry.runtime.balance import estimated_bytes
from rowferry.runtime.files import Location, HadoopPath
from rowferry.runtime.scratch import ScratchDir
from rowferry.runtime.task_files import list_files
from rowferry.sources.csv_chunks import CODECS, plan_chunks, read_chunks
from rowferry.sources.csv_records import SKIPPED_FILE, parse_file_contents

MAX_WHOLE_FILE_BYTES = 32 * 2**20

_BYTES_PER_TASK = 8 * 2**20
_FILE_ID_EXPR = "replace(_metadata.file_path, ':///', ':/') AS file_id"


class CsvFiles:
    """A reader for all files at or under the given locations, with each file's path as ``file_id``.

    An uncompressed file of up to ``whole_file_bytes`` is read by a single task. Larger or compressed
    files are read in chunks (see ``csv_chunks``). Both yield the same records, without shuffling them.

    Args:
        multiline: Allow quoted values to span lines. Otherwise each line is a record.
        trim: Ignore whitespace and byte order marks at the start and end of each file.
        plain: Assume that no file is compressed, as in an export. This avoids a planning job for
            small backups.
        with_unread_files: Include files that Spark's scans ignore, so that a restore can report
            them. A zero-byte file appears as one empty line, and a hidden CSV file as skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: Sequence[Location],
        *,
        multiline: bool = True,
        trim: bool = False,
        plain: bool = False,
        with_unread_files: bool = False,
        scratch: ScratchDir | None = None,
        whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    ):
        paths = [HadoopPath.at(spark, location) for location in locations]
        if missing_paths := [str(path) for path in paths if not path.exists()]:
            raise BackupNotFound(f"No backup at {', '.join(missing_paths)}")
        patterns = [path.pattern for path in paths]
        files_df = spark.read.format("binaryFile").load(
            patterns, recursiveFileLookup=True
        )
        is_compressed = is_in(
            "lower(substring_index(_metadata.file_name, '.', -1))", CODECS
        )
        is_chunked = f"(_metadata.file_size > {whole_file_bytes} OR {is_compressed})"

        # Spark plans as if each file were at least 4 MiB, which creates too many tasks for small files.
        total_bytes = estimated_bytes(files_df)
        num_partitions = max(
            spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK
        )
        contents_df = files_df.filter(f"NOT {is_chunked}").selectExpr(
            _FILE_ID_EXPR, "string(content) AS content"
        )
        self._whole = parse_file_contents(
            contents_df.coalesce(num_partitions), multiline=multiline, trim=trim
        )
        if with_unread_files:
            self._whole = self._whole.unionByName(
                _list_skipped_files(paths), allowMissingColumns=True
            )

        self._multiline, self._chunks = multiline, None
        chunked_files_df = files_df.filter(is_chunked).selectExpr(_FILE_ID_EXPR)
        if (
            total_bytes > whole_file_bytes or not plain
        ) and not chunked_files_df.isEmpty():
            scratch = scratch or ScratchDir.lasting(spark)
            chunk_bytes = max(whole_file_bytes // 4, 64)
            self._chunks = plan_chunks(
                chunked_files_df, chunk_bytes, scratch, multiline=multiline, trim=trim
            )

    def records(self, start: int = 0, stop: int | None = None) -> DataFrame:
        """Return the records of chunks whose byte offset is in ``[start, stop)``, or all by default.

        Disjoint ranges never return the same record twice. A file that is read whole has offset 0.
        """
        whole_file_df = self._whole.limit(0) if start else self._whole
        if self._chunks is None:
            return whole_file_df
        range_filter = f"start >= {start}" + (
            "" if stop is None else f" AND start < {stop}"
        )
        contents_df = read_chunks(self._chunks.filter(range_filter))
        return whole_file_df.unionByName(
            parse_file_contents(contents_df, multiline=self._multiline)
        )

    def last_start(self) -> int:
        """Return the largest start offset of any chunk, or 0 if no file is chunked."""
        return (
            0
            if self._chunks is None
            else self._chunks.selectExpr("max(start)").first()[0]
        )


def read_records(
    spark: SparkSession, locations: Sequence[Location], **options: Any
) -> DataFrame:
    """Read the records of all files at or under the locations; see ``CsvFiles`` for the options."""
    return CsvFiles(spark, locations, **options).records()


def _list_skipped_files(paths: Sequence[HadoopPath]) -> DataFrame:
    is_hidden = r"name RLIKE '(^|/)[_.][^/]*$'"
    return (
        list_files(paths[0].spark, [path.uri for path in paths])
        .filter(
            f"IF({is_hidden}, name RLIKE '(?i)[.]csv([.]({'|'.join(CODECS)}))?$', size = 0)"
        )
        .selectExpr(
            "uri AS file_id",
            f"IF({is_hidden}, {SKIPPED_FILE}L, 1L) AS line_no",
            "'' AS text",
            "'' AS header",
            "0 AS piece",
        )
    )
