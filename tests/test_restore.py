"""Tests for table restore and recovery. All malformed CSV data here is synthetic."""

import gzip
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, strategies
from hypothesis import settings as examples

from rowferry import DateReading, FolderEndpoint, errors
from rowferry.operators import decoding, recovery, restore
from rowferry.operators.export import export_rows
from rowferry.plans.rehearsal import stopping_at
from rowferry.sources.csv_records import parse_archive_files, parse_lines
from tests.support import to_multiset, create_df, settings, stored

ACCOUNTS = "id int, name string, seen timestamp_ntz"
INVALID = object()


def archive(spark, *contents):
    """Build an archive DataFrame in which file N (1-based) was written on January N, 2026."""
    rows = [
        (file_id, datetime(2026, 1, file_id), text)
        for file_id, text in enumerate(contents, 1)
    ]
    return create_df(
        spark, "file_id bigint, written_at timestamp_ntz, content string", rows
    )


@pytest.fixture
def rejects(target):
    return target.create("rejects", restore.REJECTS_SCHEMA)


@pytest.mark.parametrize(
    ("type_name", "outcomes"),
    [
        ("string", {"": None, " ": " ", "NULL": "NULL", "007": "007"}),
        (
            "int",
            {
                " +007 ": 7,
                "-2147483648": -(2**31),
                "": None,
                "2147483648": INVALID,
                " ": INVALID,
            }
            | dict.fromkeys(["1.0", "1e3", "\t7", "7\n", "٧", "#7", "NULL"], INVALID),
        ),
        (
            "decimal(5,2)",
            {
                "1.005": Decimal("1.01"),
                " -1.005": Decimal("-1.01"),
                "999.994": Decimal("999.99"),
            }
            | dict.fromkeys(["999.995", ".5", "5.", "1,5", "1e1"], INVALID),
        ),
        (
            "double",
            {"1.0E-7": 1e-7, "-Infinity": float("-inf"), ".5": 0.5, "5d": INVALID},
        ),
        ("boolean", {"true": True, "0": False, "2": INVALID}),
        ("binary", {"00fF": b"\x00\xff", "": None, "0": INVALID, "zz": INVALID}),
        ("date", {"2026-03-14 00:00:00": date(2026, 3, 14), "0000-01-01": INVALID}),
        (
            "timestamp_ntz",
            {
                "3/14/2026 8:05": datetime(2026, 3, 14, 8, 5),
                "0001-01-01": datetime.min,
                " ": None,
            }
            | dict.fromkeys(["0000-00-00 00:00:00", "0000-01-01"], INVALID)
            | dict.fromkeys(["2026-02-30", "14 Mar 2026"], INVALID),
        ),
    ],
)
def test_fields_are_cast_strictly(spark, type_name, outcomes):
    csv_lines = ["v", *(f'"{text}"' for text in outcomes)]
    lines_df = create_df(
        spark, "line_no bigint, line_text string", list(enumerate(csv_lines, 1))
    )
    records_df = parse_lines(lines_df.selectExpr("1 AS file_id", "*"))
    decoded_df = decoding.decode_records(
        records_df, create_df(spark, f"v {type_name}").schema
    )
    data_df = decoded_df.orderBy("line_no").select("verdict", "row.v").offset(1)
    values = data_df.selectExpr(
        "verdict", "IF(verdict = 'accepted', v, NULL) AS v"
    ).toArrow()
    actual = [
        INVALID if row["verdict"] == "bad_value" else row["v"]
        for row in values.to_pylist()
    ]
    assert actual == list(outcomes.values())


@examples(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    rows=strategies.lists(
        strategies.tuples(
            strategies.none()
            | strategies.text('",\\\r\n\t\0 \ufeffNULé📦')
            | strategies.text(),
            strategies.none() | strategies.integers(-(2**63), 2**63 - 1),
            strategies.none() | strategies.floats(allow_nan=False),
            strategies.none() | strategies.decimals(-(10**9), 10**9, places=9),
            strategies.none() | strategies.binary(),
            strategies.none() | strategies.datetimes(),
        ),
        min_size=30,
    )
)
def test_round_trip_loses_only_empty_values_and_fractional_seconds(
    spark, tmp_path_factory, rows
):
    schema = "t string, n bigint, w double, q decimal(19,9), b binary, at timestamp_ntz"
    base_dir = tmp_path_factory.mktemp("trip")
    target = FolderEndpoint(spark, base_dir / "tables")
    table = stored(target, "restored", schema)
    export_rows(create_df(spark, schema, rows), base_dir / "backup", rows_per_file=20)
    report = restore.restore_csv(base_dir / "backup", target, "restored")
    assert (report.inserted_rows, report.rejected) == (len(rows), {})
    assert to_multiset(
        tuple(row.values()) for row in table.read().toArrow().to_pylist()
    ) == to_multiset(
        (t or None, n, w, q, b or None, at and at.replace(microsecond=0))
        for t, n, w, q, b, at in rows
    )


def test_round_trip_preserves_timestamps_nested_types_and_null_rows(
    spark, target, tmp_path
):
    queries = {
        "nested": """SELECT TIMESTAMP '2026-03-08 07:30:00Z' AS at, array(1, NULL) AS a,
                            map('k"', 'v') AS m, named_struct('x', 1.5D) AS s""",
        "lone": r"SELECT explode(array(NULL, ' ', 'a\r', NULL)) AS v",
    }
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        for name, query in queries.items():
            df = spark.sql(query)
            table = target.create(name, df.schema)
            export_rows(df, tmp_path / name, time_zone="Asia/Jakarta")
            restore.restore_csv(
                tmp_path / name, target, name, dates=DateReading("Asia/Jakarta")
            )
            assert table.read().collect() == df.collect()


def test_restores_manually_edited_backup(spark, target, tmp_path):
    table = stored(target, "accounts", ACCOUNTS)
    export_rows(create_df(spark, ACCOUNTS, [(1, "tpyo", None)]), tmp_path / "backup")
    (csv_path,) = (tmp_path / "backup").glob("*.csv")
    csv_path.write_text(csv_path.read_text().replace("tpyo", "typo"))
    restore.restore_csv(csv_path, target, "accounts")
    assert to_multiset(table) == to_multiset([(1, "typo", None)])


def test_every_line_and_file_is_restored_or_rejected(target, tmp_path):
    files = {
        "good": 'NAME,id\r\n"",1\r\nshort\r\nx,#2\r\n b ,3\r\n',
        "empty": "",
        "header_only": "id\n",
        "foreign": "id,legacy\n1,2\n",
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content.encode())
    table = stored(target, "accounts", ACCOUNTS, [(0, "old", None)])
    report = restore.restore_csv(tmp_path / "in", target, "ACCOUNTS", rejects="rejects")

    assert to_multiset(table) == to_multiset(
        [(0, "old", None), (1, None, None), (3, " b ", None)]
    )
    assert (report.inserted_rows, report.date_columns) == (2, ("seen",))
    expected = [
        ("good", 3, "malformed", "expected 2 fields", "short\r"),
        ("good", 4, "bad_value", "id", "x,#2\r"),
        ("foreign", 2, "refused", "unknown_column", "1,2"),
        ("foreign", None, "refused_file", "unknown_column", None),
        ("empty", None, "refused_file", "empty", None),
        ("header_only", None, "no_valid_row", None, None),
    ]
    rejects_df = target.read("rejects").selectExpr(
        "split_part(file_id, '/', -1)", "* EXCEPT (file_id)"
    )
    assert to_multiset(
        rejects_df.drop("found_fields", "expected_fields")
    ) == to_multiset(expected)
    malformed_df = rejects_df.filter("reason = 'malformed'").select(
        "found_fields", "expected_fields"
    )
    assert to_multiset(malformed_df) == to_multiset([(1, 2)])
    assert report.rejected == {
        reason: n for (reason,), n in to_multiset([e[2:3] for e in expected]).items()
    }


def test_restore_raises_if_target_table_is_missing(target, tmp_path):
    with pytest.raises(errors.TableNotFound):
        restore.restore_csv(tmp_path, target, "accounts")


def test_each_file_is_restored_atomically(spark, target):
    contents = ["id\n1\n1\n2,3", "id\n4\nx", "id,id\n5,5", "id,id\n6", "id\n", ""]
    table = stored(target, "accounts", ACCOUNTS)
    results_df = restore.restore_files_atomically(
        parse_archive_files(archive(spark, *contents)), table
    )
    assert [tuple(row)[1:] for row in results_df.orderBy("file_id").collect()] == [
        ("restored", 2),
        ("bad_value", 0),
        ("bad_header", 0),
        ("no_valid_row", 0),
        ("no_data", 0),
        ("no_data", 0),
    ]
    assert to_multiset(table) == to_multiset([(1, None, None)] * 2)


def test_insert_missing_rows_uses_latest_record_and_is_idempotent(
    spark, target, rejects
):
    contents = (
        "id,name\n1,x\n2,first\n3,first\n,keyless",
        "id,name\n2,b\n2,last",
        "id\n3",
    )
    files_df = archive(spark, *contents)
    table = stored(target, "accounts", ACCOUNTS, [(1, "stored", None)])
    report = recovery.insert_missing_rows(
        parse_archive_files(files_df), table, ["id"], rejects
    )
    assert to_multiset(report.inserted) == to_multiset(
        [(2, "last", None, 2, 3), (3, None, None, 3, 2)]
    )
    assert (report.inserted_rows, report.skipped_rows) == (2, 5)
    rerun_report = recovery.insert_missing_rows(
        parse_archive_files(files_df), table, ["id"], rejects
    )
    assert rerun_report.inserted_rows == 0
    assert to_multiset(table) == to_multiset(
        [(1, "stored", None), (2, "last", None), (3, None, None)]
    )


def test_partial_backup_overwrites_only_its_own_columns(spark, target, rejects):
    files_df = archive(
        spark,
        "id,name,seen\n1,a,2025-01-01\n2,b,2025-01-01",
        "id,name\n1,early\n1,\n,keyless",
        "id,name\n2,too late",
    )
    table = stored(target, "accounts", ACCOUNTS)
    recovery.rebuild_as_of(files_df, datetime(2026, 1, 2), table, ["id"], rejects)
    assert to_multiset(table) == to_multiset(
        [(1, None, datetime(2025, 1, 1)), (2, "b", datetime(2025, 1, 1))]
    )


def test_backup_coverage_counts_only_restorable_lines(spark):
    files_df = archive(
        spark, "id\n1\n1\n2\n9", "id,seen\n1,\n3,never", "id,legacy\n3,x"
    )
    jan_1 = datetime(2026, 1, 1)
    jan_2 = datetime(2026, 1, 2)
    live_df = create_df(
        spark, ACCOUNTS, [(1, "a", jan_2), (2, "b", jan_2), (3, "c", None)]
    )
    assert to_multiset(
        recovery.backup_coverage(files_df, live_df, "id", "seen")
    ) == to_multiset(
        [(1, 2, jan_2, "covered"), (2, 1, jan_1, "stale"), (3, 0, None, "never")]
    )


@pytest.mark.parametrize("batch_bytes", [150, 10**6])
def test_batched_restore_resumes_from_checkpoint(
    spark, target, rejects, tmp_path, batch_bytes
):
    records = [f'{i},"a,\n{i},b",' for i in range(25)]
    records[3], records[20] = '3,"three\nwhole\nlines"', "x,,"
    backup_path = tmp_path / "accounts.csv.gz"
    backup_path.write_bytes(
        gzip.compress("\n".join(["id,name,seen", *records]).encode())
    )
    table = stored(target, "accounts", ACCOUNTS)
    restore_args = (backup_path, table, rejects, tmp_path / "checkpoint")

    with stopping_at(step=1) as interrupt:
        restore.restore_in_batches(
            *restore_args, batch_bytes=batch_bytes, after_commit=interrupt
        )
    committed_rows = table.count()
    assert 0 < committed_rows < 23 if batch_bytes == 150 else committed_rows == 23
    assert (
        restore.restore_in_batches(*restore_args, batch_bytes=99).inserted_rows
        == 23 - committed_rows
    )

    assert to_multiset(table) == to_multiset(
        (n, f"a,\n{n},b", None) for n in range(25) if n not in (3, 20)
    )
    assert to_multiset(rejects.read().drop("file_id", "detail")) == to_multiset(
        [(8, "malformed", records[3], 2, 3), (43, "bad_value", "x,,", 3, 3)]
    )
    backup_path.write_bytes(gzip.compress(b"id"))
    with pytest.raises(errors.BackupMismatch):
        restore.restore_in_batches(*restore_args)


@pytest.mark.parametrize("rejects_name", [None, "bad"])
def test_hidden_file_is_reported_as_skipped(target, tmp_path, rejects_name):
    (tmp_path / "in").mkdir()
    for name in ("a.csv", "_b.csv", "_SUCCESS"):
        (tmp_path / "in" / name).write_text("id\n1\n")
    stored(target, "accounts", ACCOUNTS)
    report = restore.restore_csv(
        tmp_path / "in", target, "accounts", rejects=rejects_name
    )
    assert (report.inserted_rows, report.rejected) == (1, {"skipped_file": 1})


def test_retrying_failed_restore_does_not_duplicate_rejects(
    target, rejects, tmp_path, monkeypatch
):
    (tmp_path / "a.csv").write_text("id\n1\nx\n")
    table = stored(target, "accounts", ACCOUNTS)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(restore, "append_accepted", lambda *_: 1 / 0)
        restore.restore_csv(tmp_path / "a.csv", target, "accounts", rejects="rejects")
    restore.restore_csv(tmp_path / "a.csv", target, "accounts", rejects="rejects")
    assert (table.count(), rejects.count()) == (1, 1)
