"""Tests for parsing CSV backups into records and fields. All malformed CSV data is synthetic."""

import gzip
import random
import sys

import pytest

from rowferry.errors import BackupNotFound, RecordTooLarge
from rowferry.functions.text import TRIM_CHARACTERS, trim_whitespace
from rowferry.operators import decoding
from rowferry.sources import csv_records
from rowferry.sources.archive import assemble_file, unpack_archive
from rowferry.sources.csv_reader import read_records
from tests.support import to_multiset, get_executed_plan, read_data_files, create_df

LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"

FIELD_PARSING_CASES = {
    '1,,""': ["1", "", ""],
    '2,"x,y","p""q"': ["2", "x,y", 'p"q'],
    '5,ab"c,d"e,z': ["5", "abc,de", "z"],
    '8, sp ,"back\\"': ["8", " sp ", "back\\"],
    '9,a,"open, end': ["9", "a", "open, end"],
    '"""",a""b,': ['"', "ab", ""],
    "a\r,b\r\r": ["a\r", "b\r"],
    "": [""],
    '"' + 'x""' * 30_000 + '"': ['x"' * 30_000],
}


def expected_fields(line):
    """Parse a line into fields, as an independent reference implementation.

    Splitting on quotes yields segments that alternate between unquoted and quoted text.
    """
    segments = line.removesuffix("\r").split('"')
    delimited = [
        (
            segment
            if index % 2
            else segment.replace(",", "\0") or ('"' * (0 < index < len(segments) - 1))
        )
        for index, segment in enumerate(segments)
    ]
    return "".join(delimited).split("\0")


def expected_records(lines, multiline):
    """Return the line number and text of each record in a file, including the header."""
    records = []
    for line_no, line in enumerate(lines, 1):
        if multiline and line_no > 2 and records[-1][1].count('"') % 2:
            records[-1] = (records[-1][0], f"{records[-1][1]}\n{line}")
        else:
            records.append((line_no, line))
    return records


def random_lines(rng, count):
    return [
        "".join(rng.choices('ab ,,""\ré\\', k=rng.randrange(7))) for _ in range(count)
    ]


def well_formed(records):
    """Return the data records with two fields, matching the headers of the random files."""
    return [row for row in records if row[1] > 1 and len(expected_fields(row[2])) == 2]


def test_field_parsing_matches_reference_for_known_and_random_lines(spark):
    assert {
        line: expected_fields(line) for line in FIELD_PARSING_CASES
    } == FIELD_PARSING_CASES
    lines = ["a,b", *FIELD_PARSING_CASES, *random_lines(random.Random(1), 3000)]
    lines_df = create_df(
        spark,
        LINES_SCHEMA,
        [(1, line_no, line) for line_no, line in enumerate(lines, 1)],
    )
    assert to_multiset(
        decoding.parse_record_fields(csv_records.parse_lines(lines_df))
    ) == to_multiset(
        (1, line_no, ordinal, {1: "a", 2: "b"}.get(ordinal), text)
        for line_no, line in enumerate(lines[1:], 2)
        for ordinal, text in enumerate(expected_fields(line), 1)
    )


def test_multiline_records_are_joined_across_blocks_in_any_order(spark, monkeypatch):
    monkeypatch.setattr(csv_records, "LINES_PER_BLOCK", 4)
    rng = random.Random(2)
    files = {
        file_id: ['a,"b', *random_lines(rng, rng.randrange(120))]
        for file_id in range(60)
    }
    rows = [
        (i, line_no, line)
        for i, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    rng.shuffle(rows)
    records_df = csv_records.parse_lines(
        create_df(spark, LINES_SCHEMA, rows), multiline=True
    )
    actual = to_multiset(records_df.select("file_id", "line_no", "text"))
    expected = [
        (i, *record) for i in files for record in expected_records(files[i], True)
    ]
    assert any("\n" in text for *_, text in well_formed(expected))
    assert actual == to_multiset(expected)


def test_record_with_unclosed_quote_is_split_into_bounded_pieces(spark):
    lines_df = spark.range(1, 50_001).selectExpr(
        "1L AS file_id",
        "id AS line_no",
        """decode(id, 1, 'a,b', 3, '"x,y', 'x,y') AS line_text""",
    )
    records_df = csv_records.parse_lines(lines_df, multiline=True)
    pieces = records_df.filter("line_no >= 3").orderBy("piece").collect()
    assert [(row.line_no, row.piece, row.counted_fields) for row in pieces] == [
        (3, piece, 1) for piece in range(4)
    ]
    assert max(row.text.count("\n") for row in pieces) < csv_records.LINES_PER_PIECE
    assert "\n".join(row.text for row in pieces) == '"' + "\n".join(["x,y"] * 49_998)
    decoded_df = decoding.decode_records(
        records_df, create_df(spark, "a string, b string").schema
    )
    summary = decoding.summarize_files(decoded_df).first()
    assert (summary.data_lines, summary.malformed_lines) == (2, 1)


@pytest.mark.parametrize("whole_file_bytes", [0, 400, 10**6])
@pytest.mark.parametrize(
    ("multiline", "trim"), [(True, False), (False, True), (True, True)]
)
def test_whole_file_and_split_reads_return_same_records(
    spark, tmp_path, whole_file_bytes, multiline, trim
):
    rng, expected = random.Random(3), []
    files = [["a,b", *random_lines(rng, 20 * file_no)] for file_no in range(12)]
    files += [['a,"b', "1,2", '"runaway', *["x,y"] * 300], [" \u3000" * 300]]
    for file_no, lines in enumerate(files):
        content = (
            "\ufeff \n\r\n" * trim + "\n".join(lines) + rng.choice(["", "\n", " \n\n"])
        )
        if file_no % 3 == 1:
            (tmp_path / f"file {file_no}.csv.gz").write_bytes(
                gzip.compress(content.encode())
            )
        else:
            (tmp_path / f"file {file_no}.csv").write_bytes(content.encode())
        stripped = (
            content.strip("\ufeff\u3000 \r\n") if trim else content.removesuffix("\n")
        )
        expected += [
            (file_no, *record)
            for record in expected_records(stripped.split("\n"), multiline)
        ]

    records_df = read_records(
        spark,
        [tmp_path],
        multiline=multiline,
        trim=trim,
        whole_file_bytes=whole_file_bytes,
    )
    file_no = r"int(regexp_extract(file_id, r'%20(\d+)\.csv'))"
    assert to_multiset(
        records_df.selectExpr(file_no, "line_no", "text")
    ) == to_multiset(expected)


def test_python_and_sql_trim_same_characters(spark):
    char_expr = "decode(unhex(lpad(hex(id), 8, '0')), 'UTF-32')"
    code_points_df = spark.range(sys.maxunicode).filter(
        "id NOT BETWEEN 55296 AND 57343"
    )
    trimmed_code_points = code_points_df.filter(
        f"{trim_whitespace(char_expr)} = ''"
    ).collect()
    assert {chr(code_point) for (code_point,) in trimmed_code_points} == set(
        TRIM_CHARACTERS
    )


def test_large_file_is_read_in_parallel_without_shuffling_text(spark, tmp_path):
    (tmp_path / "big.csv").write_text("a,b\n" + '1,"two\nlines"\n' * 5000)
    records_df = read_records(spark, [tmp_path], whole_file_bytes=4000)
    assert len(to_multiset(records_df.selectExpr("spark_partition_id()"))) >= 8
    assert "Exchange" not in get_executed_plan(records_df).partition("MapInArrow")[0]


def test_oversized_record_raises_with_file_and_line_number(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "_LARGEST_VALUE_BYTES", 500)
    lines = ["a,b", '1,"long', *["line"] * 200, 'end"']
    (tmp_path / "big.csv").write_text("\n".join(lines))
    with pytest.raises(RecordTooLarge, match="big.csv .* line 2"):
        read_records(spark, [tmp_path], whole_file_bytes=0)
    lines_df = create_df(
        spark,
        LINES_SCHEMA,
        [(7, line_no, line) for line_no, line in enumerate(lines, 1)],
    )
    with pytest.raises(RecordTooLarge, match="7 .* line 2"):
        csv_records.parse_lines(lines_df, multiline=True)


def test_missing_path_raises_backup_not_found(spark, tmp_path):
    with pytest.raises(BackupNotFound):
        read_records(spark, [tmp_path / "nothing"])


def test_headers_are_normalized_and_validated(spark):
    cases = {
        " \ufeff\n": ("", 0, "id,name", "empty"),
        '\ufeff "NAME" ,Id\r\n1,2\r\n\r\n3\r\n': ("name,id", 3, "", "ok"),
        "id\n1": ("id", 1, "name", "ok"),
        "id,name\n": ("id,name", 0, "", "no_data"),
        "id,ID\n1": ("id,id", 1, "name", "repeated_column"),
        "id,id,\n1": ("id,id,", 1, "name", "unknown_column"),
        "id;name\n1;2": ("id;name", 1, "id,name", "unknown_column"),
        '" id"\n1': (" id", 1, "id,name", "unknown_column"),
        '""': ("", 0, "id,name", "unknown_column"),
    }
    archive_df = create_df(
        spark, "file_id string, content string", [(text, text) for text in cases]
    )
    schema = create_df(spark, "id int, name string").schema
    result_df = decoding.validate_headers(
        csv_records.parse_archive_files(archive_df), schema
    )
    assert to_multiset(result_df) == to_multiset(
        (content, *expected) for content, expected in cases.items()
    )


def test_unpack_archive_preserves_bytes_and_prevents_path_traversal(spark, tmp_path):
    rows = [
        (1, "a.csv", "\ufeffx\r\n"),
        (2, "a._COPYING_", ""),
        (3, "../../b.csv", "é"),
    ]
    archive_df = create_df(
        spark, "file_id bigint, file_name string, content string", rows
    )
    assert unpack_archive(archive_df, tmp_path / "the files") == 3
    assert read_data_files(tmp_path) == {
        "the files/1-a.csv": "\ufeffx\r\n".encode(),
        "the files/2-a._COPYING_.csv": b"",
        "the files/3-.._.._b.csv": "é".encode(),
    }


@pytest.mark.parametrize("count", [0, 500])
def test_assemble_file_concatenates_blocks_in_block_order(spark, tmp_path, count):
    blocks = [(7 * i, f"é{i}\r") for i in range(count)]
    blocks_df = create_df(spark, "block_no bigint, block_text string", blocks[::-1])
    content = "".join(text for _, text in blocks).encode()
    assert assemble_file(blocks_df, tmp_path / "one file.csv") == len(content)
    assert read_data_files(tmp_path) == {"one file.csv": content}
