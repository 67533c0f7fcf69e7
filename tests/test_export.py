"""Tests for CSV export output, overwrite protection and resuming."""

import csv
import io
import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from rowferry import errors
from rowferry.operators import estimate, export
from tests.support import read_data_files, create_df, stored

KEY_VALUE_SCHEMA = "k int, v string"


def read_csv_records(directory):
    """Parse each file under a directory with Python's csv module, keeping the header record."""
    return {
        name: list(csv.reader(io.StringIO(content.decode(), newline="")))
        for name, content in read_data_files(directory).items()
    }


def test_export_writes_expected_bytes(spark, tmp_path):
    schema = """n int, t string, q decimal(9,3), at timestamp_ntz, on date, b binary,
        a array<string>"""
    timestamp = datetime(2026, 3, 4, 5, 6, 7, 999999)
    day = date(2026, 3, 4)
    rows = [(-1, ' a"b,\\\r\né ', Decimal(2), timestamp, day, b"\x01\xff", ["x"])]
    rows += [(None, "", None, None, None, None, None)]
    df = create_df(spark, schema, rows).coalesce(1)
    report = export.export_rows(df, tmp_path / "out")
    expected_data = (
        '"-1"," a""b,\\\r\né ","2.000","2026-03-04 05:06:07","2026-03-04 00:00:00",'
        '"01FF","[""x""]"\n'
        ',"",,,,,\n'
    ).encode()
    assert read_data_files(tmp_path) == {
        "out/part-0000000-0000000.csv": b"n,t,q,at,on,b,a\n" + expected_data
    }
    assert (report.rows, report.files, report.data_bytes) == (2, 1, len(expected_data))
    assert tuple(estimate.measure_export(df).first()) == (2, len(expected_data))


def test_chunks_have_headers_and_file_names_sort_in_row_order(spark, tmp_path):
    sorted_df = spark.range(500).repartitionByRange(4, "id").sortWithinPartitions("id")
    filtered_df = sorted_df.filter("id >= 130")
    export.export_rows(filtered_df, tmp_path / "out", rows_per_file=37)
    files = read_csv_records(tmp_path / "out").values()
    assert all(records[0] == ["id"] and 1 < len(records) <= 38 for records in files)
    assert [int(id_) for records in files for (id_,) in records[1:]] == list(
        range(130, 500)
    )


@pytest.mark.parametrize(
    ("chunk_rows", "prefix"), [(None, "backup"), (5, "large_backup")]
)
def test_default_output_name_includes_timestamp(source, tmp_path, chunk_rows, prefix):
    report = export.export_query(
        source, "SELECT 1 AS one", tmp_path, chunk_rows=chunk_rows
    )
    assert re.search(
        rf"/{prefix}_\d{{4}}-\d\d-\d\dT\d\d-\d\d-\d\d\.csv$", report.output
    )


@pytest.mark.parametrize("chunk_rows", [0, -1, 100_001])
def test_out_of_range_chunk_size_is_rejected(source, tmp_path, chunk_rows):
    with pytest.raises(errors.ConfigurationError):
        export.export_query(source, "SELECT 1", tmp_path, chunk_rows=chunk_rows)


def test_replacing_output_requires_overwrite_and_non_empty_result(source, tmp_path):
    def run_export(query, **options):
        export.export_query(source, query, tmp_path, "out", **options)

    run_export("SELECT 'old' AS v")
    with pytest.raises(errors.OutputExists):
        run_export("SELECT 'new' AS v")
    with pytest.raises(errors.EmptyResult):
        run_export("SELECT 'new' AS v WHERE false", overwrite=True)
    assert list(read_data_files(tmp_path).values()) == [b'v\n"old"\n']
    run_export("SELECT 'new' AS v", overwrite=True)
    assert list(read_data_files(tmp_path).values()) == [b'v\n"new"\n']
    assert [path.read_bytes() for path in tmp_path.glob("_replaced-*/out/*.csv")] == [
        b'v\n"old"\n'
    ]


def test_backup_tables_writes_nothing_if_any_output_exists(source, tmp_path):
    stored(source, "filled", KEY_VALUE_SCHEMA, [(1, "é")])
    stored(source, "empty", KEY_VALUE_SCHEMA)
    export.backup_tables(source, ["empty"], tmp_path / "out")
    with pytest.raises(errors.OutputExists):
        export.backup_tables(source, ["filled", "empty"], tmp_path / "out")
    assert not read_data_files(tmp_path / "out")
    reports = export.backup_tables(
        source, ["filled", "empty"], tmp_path / "out", overwrite=True
    )
    summaries = [
        (report.header, report.rows, report.data_bytes) for report in reports.values()
    ]
    assert summaries == [("k,v", 1, 9), ("k,v", 0, 0)]


def test_resumed_daily_export_rewrites_only_incomplete_days(spark, tmp_path):
    timestamps = [
        datetime(2026, 3, day, hour) for day in (1, 2, 5) for hour in (0, 23)
    ] + [None]
    df = create_df(spark, "at timestamp_ntz", [(ts,) for ts in timestamps])
    output_dir = tmp_path / "out"

    def fail_in_second_batch(day):
        if day == "2026-03-05":
            raise InterruptedError

    with pytest.raises(InterruptedError):
        export.export_by_day(
            df, "at", output_dir, waves=2, after_day=fail_in_second_batch
        )
    completed_inodes = {
        path: path.stat().st_ino for path in output_dir.glob("2026-03-0[12]/*.csv")
    }
    # Simulate a truncated file.
    next(output_dir.glob("2026-03-05/*.csv")).write_text('at\n"2026-03')

    assert export.export_by_day(df, "at", output_dir, waves=2) == [
        "2026-03-05",
        "unknown",
    ]
    assert export.export_by_day(df, "at", output_dir) == []
    assert completed_inodes and completed_inodes == {
        path: path.stat().st_ino for path in completed_inodes
    }
    written = [
        (name.split("/")[0], "".join(record))
        for name, records in read_csv_records(output_dir).items()
        for record in records[1:]
    ]
    assert sorted(written) == [
        (f"{ts:%F}", str(ts)) if ts else ("unknown", "") for ts in timestamps
    ]


def test_skewed_day_is_split_across_files(spark, tmp_path):
    day_expr = "date_add(DATE '2026-03-01', int(IF(id % 100 = 0, id / 1000, 0))) AS day"
    df = spark.range(8000, numPartitions=32).selectExpr(day_expr)
    export.export_by_day(df, "day", tmp_path, waves=1)
    row_counts = [
        len(records) - 1
        for records in read_csv_records(tmp_path / "2026-03-01").values()
    ]
    assert sum(row_counts) == 7930 and max(row_counts) < 3000
