"""Split a large or compressed CSV file into record-aligned chunks without shuffling its contents.

The first pass counts the quotes and lines in each byte range and finds two candidate offsets for
its first record: one if the range begins inside quotes, and one if it does not. A running total of
the quote counts determines which applies. The second pass reads each chunk as if it were a small
file with the same header, so chunked and whole files share the same record parser.
"""

import io
import math
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from shutil import copyfileobj

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowferry.functions.text import TRIM_CHARACTERS
from rowferry.runtime.scratch import ScratchDir
from rowferry.runtime.task_files import create_file, flat_map_rows, open_file
from rowferry.sources.csv_records import validate_value_sizes

CODECS = {"gz": "gzip", "gzip": "gzip", "deflate": "gzip", "bz2": "bz2", "zst": "zstd"}

_BODY_SCHEMA = "file_id string, stored_at string, header binary, body_start bigint, body_stop bigint"
_RANGE_COUNTS_SCHEMA = "begin bigint, quotes bigint, lines bigint, cuts array<struct<at: bigint, lines: bigint>>"
_CONTENT_SCHEMA = "file_id string, first_line bigint, content binary"
_PADDING_BYTES = tuple(character.encode() for character in TRIM_CHARACTERS)
_RANGES_PER_TASK = 8


def plan_chunks(
    files_df: DataFrame,
    chunk_bytes: int,
    scratch: ScratchDir,
    *,
    multiline: bool,
    trim: bool,
) -> DataFrame:
    """Compute and materialize the ``start``, ``stop`` and ``first_line`` of each ``file_id``'s chunks.

    A compressed file is not splittable, so one task first decompresses it to the scratch directory.
    """
    inflated = scratch.folder / "inflated"
    inflated.make_folder()
    bodies_df = scratch.pin(
        flat_map_rows(files_df, partial(_find_body, inflated.uri, trim), _BODY_SCHEMA)
    )
    offsets_expr = (
        f"sequence(body_start, greatest(body_stop - 1, body_start), {chunk_bytes})"
    )
    ranges_df = _repartition_ranges(
        bodies_df.selectExpr("*", f"explode({offsets_expr}) AS begin")
    )

    file_window = "PARTITION BY file_id ORDER BY begin"
    chunks_df = scratch.pin(
        flat_map_rows(
            ranges_df,
            partial(_scan_range, chunk_bytes, multiline),
            f"{_BODY_SCHEMA}, {_RANGE_COUNTS_SCHEMA}",
        )
        .selectExpr(
            "*",
            f"cuts[int((sum(quotes) OVER ({file_window}) - quotes) % 2)] AS cut",
            f"sum(lines) OVER ({file_window}) - lines AS earlier_lines",
        )
        .filter("cut IS NOT NULL")
        .selectExpr(
            "file_id",
            "stored_at",
            "header",
            "cut.at AS start",
            f"coalesce(lead(cut.at) OVER ({file_window}), body_stop) AS stop",
            "2 + earlier_lines + cut.lines AS first_line",
        )
    )
    validate_value_sizes(
        chunks_df.selectExpr("file_id", "first_line", "stop - start AS bytes")
    )
    return chunks_df


def read_chunks(chunks_df: DataFrame) -> DataFrame:
    """Read planned chunks as ``file_id``, ``first_line`` and ``content`` (header plus chunk text)."""
    contents_df = flat_map_rows(
        _repartition_ranges(chunks_df), _read_chunk, _CONTENT_SCHEMA
    )
    return contents_df.withColumn("content", contents_df["content"].cast("string"))


def _repartition_ranges(ranges_df: DataFrame) -> DataFrame:
    parallelism = ranges_df.sparkSession.sparkContext.defaultParallelism
    return ranges_df.repartition(
        max(math.ceil(ranges_df.count() / _RANGES_PER_TASK), parallelism)
    )


def _find_body(inflated: str, trim: bool, file: dict) -> Iterator[dict]:
    data_uri = file["file_id"]
    if codec := CODECS.get(data_uri.rpartition(".")[2].lower()):
        data_uri = f"{inflated}/{uuid.uuid4().hex}"
        with open_file(file["file_id"]) as compressed, create_file(
            data_uri
        ) as decompressed:
            copyfileobj(
                pa.CompressedInputStream(compressed, codec), decompressed, 2**20
            )

    with io.BufferedReader(open_file(data_uri)) as stream:
        start, stop = 0, stream.seek(0, io.SEEK_END)
        while trim and (
            pad_len := _get_padding_length(
                stream, start, min(start + 3, stop), bytes.startswith
            )
        ):
            start += pad_len
        while trim and (
            pad_len := _get_padding_length(
                stream, max(stop - 3, start), stop, bytes.endswith
            )
        ):
            stop -= pad_len
        stream.seek(start)
        header = stream.readline(stop - start)
    yield file | {
        "stored_at": data_uri,
        "header": header.removesuffix(b"\n"),
        "body_start": start + len(header),
        "body_stop": stop,
    }


def _get_padding_length(
    stream: io.BufferedReader, start: int, stop: int, has_affix: Callable
) -> int:
    """Return the byte length of the padding character at one end of a byte range, or 0 if none."""
    stream.seek(start)
    data = stream.read(stop - start)
    return next(
        (len(character) for character in _PADDING_BYTES if has_affix(data, character)),
        0,
    )


def _scan_range(size: int, multiline: bool, part: dict) -> Iterator[dict]:
    range_start = part["begin"]
    body_stop = part["body_stop"]
    with open_file(part["stored_at"]) as file:
        data = np.frombuffer(
            file.read_at(min(size, body_stop - range_start), range_start), np.uint8
        )
    line_ends = np.flatnonzero(data == ord("\n"))
    quote_offsets = np.flatnonzero(data == ord('"')) if multiline else []
    parities = np.searchsorted(quote_offsets, line_ends) % 2

    def find_first_record(initial_parity: int) -> dict | None:
        if range_start == part["body_start"]:
            return {"at": range_start, "lines": 0}
        ends = np.flatnonzero(
            (parities == initial_parity) & (range_start + line_ends + 1 < body_stop)
        )
        return (
            {"at": range_start + line_ends[ends[0]] + 1, "lines": ends[0] + 1}
            if len(ends)
            else None
        )

    split_points = [find_first_record(0), find_first_record(1)]
    yield part | {
        "quotes": len(quote_offsets),
        "lines": len(line_ends),
        "cuts": split_points,
    }


def _read_chunk(chunk: dict) -> Iterator[dict]:
    with open_file(chunk["stored_at"]) as file:
        data = file.read_at(chunk["stop"] - chunk["start"], chunk["start"])
    yield chunk | {"content": chunk["header"] + b"\n" + data}
