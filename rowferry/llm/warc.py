"""Write pages to WARC archives, make archives seekable, and read records through an index.

An archive compressed as a single gzip stream is not splittable: one task must read it from the
start. ``normalize_archives`` decompresses each stream once, rewrites every record as a separate
gzip member, and writes a sidecar index of member offsets. Any subset of records can then be read
in parallel.

Tasks use deterministic file names and publish each file atomically, so retries after an executor
loss are idempotent.
"""

import gzip
import hashlib
import io
import json
import posixpath
import zlib
from collections.abc import Iterator
from datetime import datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, regexp_replace, struct
from pyspark.sql.pandas.types import from_arrow_schema

from rowferry.llm.support.arrays import split_batches
from rowferry.llm.support.bloom import join_sparse
from rowferry.llm.support.columns import quoted_col, text_or_empty
from rowferry.llm.support.groups import with_group_aggregates
from rowferry.llm.warc_format import (
    WarcRecord,
    encode_header_uri,
    build_http_record,
    parse_records,
)
from rowferry.runtime.files import Location, HadoopPath, create_output_folder
from rowferry.runtime.scratch import ScratchDir
from rowferry.runtime.task_files import create_file, open_file

INDEX_SUFFIX = ".idx"

_INDEX_SCHEMA = (
    "offset bigint, length bigint, record_type string, record_id string, url string"
)
_NORMALIZE_RESULT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "damage": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
_BUFFER_BYTES = 2**20
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def write_archives(
    pages: DataFrame,
    destination: Location,
    *,
    collection: str,
    fetched_at: datetime,
    min_revisit_bytes: int = 100,
    level: int = 1,
) -> DataFrame:
    """Write one WARC record per page to a new directory, as one gzip stream per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and the others as revisits of it. A null ``html`` becomes an empty
    payload, and a null ``url`` becomes ``about:blank``. Payloads are never truncated. Rows with a
    null id are always responses, and duplicate rows are all written. Other columns are ignored.
    Empty input produces no files.

    Args:
        pages: A DataFrame with ``page_id``, ``url`` and ``html`` columns.
        collection: Namespace that makes record ids (``<urn:collection:page_id>``) unique.
        fetched_at: Timestamp of the records, in UTC.

    Returns:
        One row per file with its ``archive`` location and number of ``records``.
    """
    scratch = ScratchDir.lasting(pages.sparkSession)
    output_dir = create_output_folder(pages.sparkSession, destination).uri
    warc_date = fetched_at.strftime("%Y-%m-%dT%H:%M:%SZ")

    def build_record(page: dict) -> bytes:
        fields = {
            "WARC-Type": "revisit" if page["original"] else "response",
            "WARC-Record-ID": f"<urn:{collection}:{page['name']}>",
            "WARC-Date": warc_date,
            "WARC-Target-URI": encode_header_uri(page["url"]),
            "WARC-Payload-Digest": f"sha256:{page['digest']}",
        }
        if original := page["original"]:
            fields |= {
                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                "WARC-Refers-To": f"<urn:{collection}:{original['page_id']}>",
                "WARC-Refers-To-Target-URI": encode_header_uri(original["url"]),
                "WARC-Refers-To-Date": warc_date,
            }
        return build_http_record(
            fields, b"" if original else page["payload"], len(page["payload"])
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(split_batches(batches, "payload", _BUFFER_BYTES))
        if not (first_row := next(rows, None)):
            return
        archive_path = f"{output_dir}/part-{TaskContext.get().partitionId():07}.warc.gz"
        record_count = 0
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        with create_file(archive_path) as file:
            for page in chain([first_row], rows):
                file.write(compressor.compress(build_record(page)))
                record_count += 1
            file.write(compressor.flush())
        yield pa.record_batch({"archive": [archive_path], "records": [record_count]})

    with_originals = _with_revisit_originals(pages, min_revisit_bytes, scratch)
    return scratch.pin(
        with_originals.mapInArrow(write_partition, "archive string, records bigint")
    )


def normalize_archives(
    spark: SparkSession, source: Location, destination: Location, *, level: int = 3
) -> DataFrame:
    """Rewrite each ``.warc.gz`` under ``source`` to a new directory, one gzip member per record.

    Records are preserved byte for byte, regardless of how the source was gzipped. Each output file
    gets a sidecar index with one JSON line per record. For a corrupt archive, the records before
    the corruption are kept.

    Returns:
        One row per file with its ``source``, new ``archive``, number of ``records``, and
        ``damage`` (an error message, or null).
    """
    output_dir = create_output_folder(spark, destination).uri

    def normalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            result = _normalize_file(row["source"], output_dir, level)
            yield pa.RecordBatch.from_pylist([result], _NORMALIZE_RESULT_SCHEMA)

    files = spark.read.format("binaryFile").load(
        HadoopPath.at(spark, source).pattern,
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    sources = files.selectExpr("_metadata.file_path AS source")
    return ScratchDir.lasting(spark).pin(
        sources.mapInArrow(
            normalize_partition, from_arrow_schema(_NORMALIZE_RESULT_SCHEMA)
        )
    )


def read_index(spark: SparkSession, location: Location) -> DataFrame:
    """Read the sidecar indexes of normalized archives, to filter and pass to ``read_records``.

    The columns are ``archive``, ``offset``, ``length``, ``record_type``, ``record_id`` and ``url``.
    """
    entries = spark.read.schema(_INDEX_SCHEMA).json(
        HadoopPath.at(spark, location).pattern,
        pathGlobFilter=f"*{INDEX_SUFFIX}",
        mode="FAILFAST",
    )
    archive_path = regexp_replace("_metadata.file_path", rf"\{INDEX_SUFFIX}$", "")
    return entries.select(archive_path.alias("archive"), "*")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by ``read_index`` rows, decompressing only their gzip members.

    The columns are ``record_type``, ``record_id``, ``url``, ``date``, ``refers_to``, ``payload``,
    ``payload_bytes`` and ``payload_digest``. The last two are computed from the payload. Revisit
    records have no payload, so they report the values declared in their headers instead.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive_path, entries in groupby(_rows(batches), itemgetter("archive")):
            with io.BufferedReader(open_file(archive_path), _BUFFER_BYTES) as file:
                for entry in entries:
                    file.seek(entry["offset"])
                    member = zlib.decompress(file.read(entry["length"]), _GZIP_WBITS)
                    rows.extend(map(_record_to_row, parse_records(io.BytesIO(member))))
                    buffered_bytes += len(member)
                    if buffered_bytes >= _BUFFER_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    return index.select("archive", "offset", "length").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by ``write_archives``."""
    return regexp_extract(record_id, r":(-?\d+)>$", 1).try_cast("long")


def _with_revisit_originals(
    pages: DataFrame, min_revisit_bytes: int, scratch: ScratchDir
) -> DataFrame:
    """Add the ``original`` page that each revisit refers to, grouping digests without payloads."""
    with_digests = pages.select(
        quoted_col("page_id").cast("long"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    ).selectExpr(
        "*", "sha2(payload, 256) AS digest", "concat(page_id, ':', digest) AS visit"
    )
    eligible = with_digests.where(
        f"page_id IS NOT NULL AND length(payload) >= {min_revisit_bytes}"
    )
    grouped = with_group_aggregates(
        scratch.pin(eligible.drop("payload")),
        "digest",
        spread_by="page_id",
        original=(F.min, struct("page_id", "url")),
    )
    revisits = (
        grouped.where("page_id != original.page_id")
        .select("visit", "original")
        .distinct()
    )
    return join_sparse(
        with_digests, scratch.pin(revisits), "visit", "left", scratch
    ).selectExpr(
        "coalesce(string(page_id), concat('unnamed-', hex(xxhash64(url, digest)))) AS name",
        "url",
        "payload",
        "digest",
        "original",
    )


def _normalize_file(source: str, output_dir: str, level: int) -> dict:
    # Hash the source path to avoid collisions between same-named files in different directories.
    stem = posixpath.basename(source).removesuffix(".warc.gz")
    archive_path = f"{output_dir}/{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    record_count, offset, error_message = 0, 0, None
    # The archive is closed before the index, so the index never references a missing file.
    with (
        open_file(source) as source_file,
        create_file(archive_path + INDEX_SUFFIX) as index_file,
        create_file(archive_path) as archive_file,
    ):
        try:
            for record in parse_records(gzip.GzipFile(fileobj=source_file, mode="rb")):
                member = zlib.compress(bytes(record), level, _GZIP_WBITS)
                archive_file.write(member)
                entry = {
                    "offset": offset,
                    "length": len(member),
                    **_extract_record_identifiers(record),
                }
                index_file.write(json.dumps(entry).encode() + b"\n")
                record_count, offset = record_count + 1, offset + len(member)
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            error_message = f"after {record_count} records: {error}"
    return {
        "source": source,
        "archive": archive_path,
        "records": record_count,
        "damage": error_message,
    }


def _extract_record_identifiers(record: WarcRecord) -> dict:
    return {
        "record_type": record.fields.get("warc-type"),
        "record_id": record.fields.get("warc-record-id"),
        "url": record.fields.get("warc-target-uri"),
    }


def _record_to_row(record: WarcRecord) -> dict:
    http_fields, payload = record.content()
    size = len(payload)
    digest = hashlib.sha256(payload).hexdigest()
    if record.fields.get("warc-type") == "revisit":
        content_length = http_fields.get("content-length", "")
        size = int(content_length) if content_length.isdecimal() else None
        digest = (
            record.fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
        )
    return _extract_record_identifiers(record) | {
        "date": record.fields.get("warc-date"),
        "refers_to": record.fields.get("warc-refers-to"),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)
