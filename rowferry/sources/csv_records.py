"""Parse CSV backups into records, from input with either one file or one line per row.

Both inputs produce a *records* DataFrame, which the restore operators consume. Its columns are:

* ``file_id`` and ``line_no``: the file and line where the record starts. Line 1 is the header.
* ``text``: the record without its trailing LF.
* ``header``: the file's normalized column names, comma-separated; null if line 1 is missing.
* ``piece``: 0, except in the continuation rows of a malformed record too long for a single row.
* ``counted_fields``: the field count of such a record across all its pieces; otherwise null.

Records parsed from whole files also have ``header_line``, the raw first line of the file.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowferry.errors import RecordTooLarge
from rowferry.functions.csv_text import (
    normalize_header,
    count_header_columns,
    split_fields,
    split_records,
    has_unbalanced_quotes,
)
from rowferry.functions.text import count_occurrences, trim_whitespace, remove_suffix
from rowferry.runtime.balance import repartition_if_small, estimate_task_count
from rowferry.runtime.frames import exprs
from rowferry.runtime.joins import broadcast_if_small, join_lookup, join_aggregate
from rowferry.runtime.scratch import ScratchDir

LINES_PER_BLOCK = 2**14
LINES_PER_PIECE = 2**14

# Sentinel ``line_no`` for the placeholder row of a file that was not read.
SKIPPED_FILE = 0

# JVM arrays are limited to 2 GiB, and a Java string uses up to two bytes per byte of a record.
_LARGEST_VALUE_BYTES = 2**30

_UNSPLIT_RECORD_EXPRS = ("0 AS piece", "int(NULL) AS counted_fields")
_LF = "\n"


def parse_file_contents(
    files: DataFrame, *, multiline: bool = False, trim: bool = False
) -> DataFrame:
    """Parse files given as ``file_id`` and ``content`` into records, without a shuffle.

    A row may also hold a chunk of a file: its header followed by the lines from ``first_line`` on.

    Args:
        multiline: Allow quoted values to span lines. Otherwise each line is a record.
        trim: Ignore whitespace and byte order marks at the start and end of each file.
    """
    lines_expr = rf"split({remove_suffix('content', _LF)}, '\n')"
    records_expr = _build_line_records_expr() if multiline else lines_expr
    return (
        files.selectExpr(
            "file_id",
            f"{'first_line - 2' if 'first_line' in files.columns else '0L'} AS skipped",
            f"{trim_whitespace('content') if trim else 'content'} AS content",
        )
        .selectExpr("*", r"substring_index(content, '\n', 1) AS header_line")
        .selectExpr(
            "*",
            f"{normalize_header('header_line')} AS header",
            f"{records_expr} AS texts",
        )
        .selectExpr(
            "* EXCEPT (content, texts)", "posexplode_outer(texts) AS (place, text)"
        )
        .filter("text IS NOT NULL AND (place > 0 OR skipped = 0)")
        .selectExpr(
            "file_id",
            "place + 1 + skipped AS line_no",
            "text",
            "header",
            "header_line",
            *_UNSPLIT_RECORD_EXPRS,
        )
    )


def parse_archive_files(files: DataFrame) -> DataFrame:
    """Parse a table of small, hand-edited files into one record per line, trimming each file."""
    return repartition_if_small(
        parse_file_contents(files, trim=True), "file_id", "line_no"
    )


def parse_lines(
    lines: DataFrame, *, multiline: bool = False, scratch: ScratchDir | None = None
) -> DataFrame:
    """Parse lines given as ``file_id``, ``line_no`` and ``line_text``, in any order, into records.

    A file is never collected into a single task, regardless of how many lines it has.
    """
    headers_df = extract_headers(lines)
    if not multiline:
        return join_headers(lines, headers_df)
    scratch = scratch or ScratchDir.lasting(lines.sparkSession)
    annotated_df = scratch.pin(_add_record_starts(lines))
    fragments_df = annotated_df.filter("is_piece")
    assembled_df = _assemble_multiline_records(
        fragments_df, headers_df, scratch
    ).coalesce(estimate_task_count(fragments_df))
    return join_headers(annotated_df.filter("NOT is_piece"), headers_df).unionByName(
        join_lookup(
            assembled_df, headers_df, ["file_id"], "left", keyed_like=fragments_df
        )
    )


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return the ``file_id`` and ``header`` of each file whose first line is in ``lines``."""
    headers_df = lines.filter("line_no = 1").selectExpr(
        "file_id", f"{normalize_header('line_text')} AS header"
    )
    return broadcast_if_small(headers_df)


def join_headers(
    lines: DataFrame, headers_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Treat each line as one record and join it to the result of ``extract_headers``."""
    records_df = lines.selectExpr(
        "file_id", "line_no", "line_text AS text", *_UNSPLIT_RECORD_EXPRS
    )
    partitioned_df = repartition_if_small(records_df, "file_id", "line_no")
    return join_lookup(partitioned_df, headers_df, ["file_id"], how, keyed_like=lines)


def validate_value_sizes(sizes_df: DataFrame) -> None:
    """Raise ``RecordTooLarge`` if any row's ``bytes`` exceeds the size limit for a single value.

    The error reports that row's ``file_id`` and ``first_line``.
    """
    if oversized := sizes_df.filter(f"bytes > {_LARGEST_VALUE_BYTES}").first():
        raise RecordTooLarge(
            f"{oversized.file_id} has a record of about {oversized.bytes} bytes, "
            f"at or soon after line {oversized.first_line}"
        )


def _build_line_records_expr() -> str:
    """Build a SQL array holding, for each line of ``content``, the record starting there or null."""
    null_padding = (
        f"array_repeat(CAST(NULL AS STRING), {count_occurrences('record', _LF)})"
    )
    padded_record = rf"IF(contains(record, '\n'), concat(array(record), {null_padding}), array(record))"
    return f"flatten(transform({split_records('content')}, record -> {padded_record}))"


def _add_record_starts(lines: DataFrame) -> DataFrame:
    """Annotate each line with whether it starts inside quotes and the line where its record starts.

    A line starts inside quotes if an odd number of preceding lines toggle the quote state, in which
    case the last of them starts its record. The running count is computed in two stages: first over
    the per-block totals of each file, then over the lines within each block.
    """
    toggles_df = lines.selectExpr(
        "file_id",
        "line_no",
        "line_text",
        f"line_no DIV {LINES_PER_BLOCK} AS block",
        f"IF(line_no > 1 AND {has_unbalanced_quotes('line_text')}, line_no, NULL) AS toggle",
    )
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    block_window = f"OVER (PARTITION BY file_id ORDER BY block {preceding_frame})"
    line_window = (
        f"OVER (PARTITION BY file_id, block ORDER BY line_no {preceding_frame})"
    )
    block_state_df = (
        toggles_df.groupBy("file_id", "block")
        .agg(*exprs("count(toggle) AS toggles", "max(toggle) AS last_toggle"))
        .selectExpr(
            "file_id",
            "block",
            f"coalesce(sum(toggles) {block_window}, 0) AS carried_toggles",
            f"max(last_toggle) {block_window} AS carried_start",
        )
    )
    return (
        toggles_df.join(block_state_df, ["file_id", "block"])
        .selectExpr(
            "*",
            f"(carried_toggles + count(toggle) {line_window}) % 2 = 1 AS starts_quoted",
            f"coalesce(max(toggle) {line_window}, carried_start) AS opened_at",
        )
        .selectExpr(
            "file_id",
            "line_no",
            "line_text",
            "starts_quoted",
            "starts_quoted OR toggle IS NOT NULL AS is_piece",
            "IF(starts_quoted, opened_at, line_no) AS record_start",
        )
    )


def _assemble_multiline_records(
    fragments_df: DataFrame, headers_df: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Concatenate the lines of each multiline record.

    One unmatched quote can turn the rest of a large file into a single record. Fields are therefore
    counted first, and a record that will be rejected for its field count is only assembled in
    pieces of ``LINES_PER_PIECE`` lines.
    """
    fields_expr = split_fields(
        """IF(starts_quoted, concat('"', line_text), line_text)"""
    )
    record_stats_df = scratch.pin(
        fragments_df.groupBy("file_id", "record_start")
        .agg(
            expr(
                f"int(least(sum(size({fields_expr}) - 1) + 1, {2**31 - 1})) AS fields"
            ),
            expr("sum(octet_length(line_text) + 1) AS bytes"),
        )
        .join(headers_df, "file_id", "left")
        .selectExpr(
            "file_id",
            "record_start",
            "bytes",
            f"nullif(fields, {count_header_columns('header')}) AS counted_fields",
        )
    )
    unsplit_df = record_stats_df.filter("counted_fields IS NULL")
    validate_value_sizes(unsplit_df.withColumnRenamed("record_start", "first_line"))

    piece_expr = f"IF(counted_fields IS NULL, 0, int((line_no - record_start) DIV {LINES_PER_PIECE}))"
    sorted_lines_expr = "sort_array(collect_list(struct(line_no, line_text))).line_text"
    return (
        join_aggregate(
            fragments_df, record_stats_df, ["file_id", "record_start"], "inner"
        )
        .groupBy(
            "file_id", "record_start", "counted_fields", expr(f"{piece_expr} AS piece")
        )
        .agg(expr(rf"array_join({sorted_lines_expr}, '\n') AS text"))
        .withColumnRenamed("record_start", "line_no")
    )
