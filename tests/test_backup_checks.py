"""Tests for backup verification and archiving. All malformed CSV data here is synthetic."""

from datetime import date, datetime

import pytest

from rowferry import TableRules, errors, export_rows, verify_backup
from rowferry.plans import exports
from tests.support import to_multiset, stored

EVENTS_SCHEMA = "k int, v string, at timestamp_ntz"
JANUARY = datetime(2026, 1, 31, 23, 59, 59, 999999)
MARCH = datetime(2026, 3, 1)
ROWS = [(1, "a\nb", JANUARY), (1, "a\nb", JANUARY), (2, "", MARCH), (None, None, None)]


def test_export_matches_source_table(source, tmp_path):
    table = stored(
        source, "events", EVENTS_SCHEMA, ROWS, TableRules(primary_key=("k",))
    )
    report = verify_backup(export_rows(table.read(), tmp_path / "backup").output, table)
    assert report.is_faithful and (report.source_rows, report.backup_rows) == (4, 4)


def test_reports_each_mismatch_type(source, tmp_path):
    table = stored(
        source, "pairs", "k int, v string", [(k, "a") for k in (None, 1, 2, 3)]
    )
    (tmp_path / "a.csv").write_text("V,K\na,1\nb,2\na,3\na,3\na,4\na\na,x\n")
    assert to_multiset(
        verify_backup(tmp_path / "a.csv", table, ["k"]).findings
    ) == to_multiset(
        [
            *[(None, None, "missing", 1, 0), (2, None, "changed", 1, 1)],
            *[(3, None, "miscounted", 1, 2), (4, None, "extra", 0, 1)],
            *[(None, 7, "malformed", None, None), (None, 8, "bad_value", None, None)],
        ]
    )


def test_reports_missing_or_rejected_backup_file(source, tmp_path):
    table = stored(source, "pairs", "k int")
    with pytest.raises(errors.BackupNotFound):
        verify_backup(tmp_path / "a.csv", table)
    (tmp_path / "a.csv").write_text("other\n1\n")
    report = verify_backup(tmp_path / "a.csv", table)
    assert (report.refusal, report.is_faithful) == ("unknown_column", False)


def test_export_reports_header_as_written(spark, data_root):
    query = "SELECT id AS UserId, name FROM app_users"
    export_df = exports.csv_export(spark, str(data_root / "sf0.001"), query)
    assert set(to_multiset(export_df.select("header"))) == {("UserId,name",)}
