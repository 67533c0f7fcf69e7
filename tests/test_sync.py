"""Tests that sync inserts missing rows, leaves existing rows unchanged and is idempotent."""

from datetime import date

import pytest

from rowferry import TableRules
from rowferry.operators import sync
from tests.support import to_multiset, create_df, stored

KEY_VALUE_SCHEMA = "k int, v string"
PRIMARY_KEY_RULES = TableRules(primary_key=("k",))


@pytest.mark.parametrize(
    ("options", "source_rows", "target_rows", "missing"),
    [
        ({"key": ["k"]}, [(1, "a"), (2, "b")], [], [(1, "a"), (2, "b")]),
        ({"key": ["k"]}, [(1, "a"), (2, "b")], [(1, "a")], [(2, "b")]),
        ({"key": ["k"]}, [(1, "new")], [(1, "old"), (9, "z")], []),
        (
            {"key": ["k"]},
            [(2, "a"), (2, "b"), (None, "c")],
            [(1, "a")],
            [(2, "a"), (2, "b")],
        ),
        ({}, [(1, "new")], [(1, "old")], [(1, "new")]),
        (
            {},
            [(1, "a"), (1, "a"), (3, "c"), (3, "c")],
            [(1, "a")],
            [(3, "c"), (3, "c")],
        ),
        ({}, [(2, None), (2, ""), (None, None)], [(2, None), (None, None)], [(2, "")]),
        (
            {"null_safe": False},
            [(2, None), (1, "a")],
            [(2, None), (1, "a")],
            [(2, None)],
        ),
        (
            {"collation": sync.CASE_ACCENT_INSENSITIVE_COLLATION},
            [(1, "CAFÉ"), (1, "cafe\u0301"), (1, "cafe "), (1, "caf-e"), (1, None)],
            [(1, "cafe")],
            [(1, "cafe "), (1, "caf-e"), (1, None)],
        ),
    ],
)
def test_finds_rows_missing_from_target(
    spark, options, source_rows, target_rows, missing
):
    source_df = create_df(spark, KEY_VALUE_SCHEMA, source_rows)
    target_df = create_df(spark, KEY_VALUE_SCHEMA, target_rows)
    assert to_multiset(
        sync.missing_rows(source_df, target_df, **options)
    ) == to_multiset(missing)


def test_row_comparison_handles_nan_binary_and_complex_types(spark):
    schema = "w double, b binary, d date, m map<string,int>, a array<int>"
    row = (float("nan"), b"\x00", date(2024, 2, 29), [("x", 1), ("y", 2)], [1, None])
    reordered_map_row = (*row[:3], row[3][::-1], row[4])
    source_df = create_df(spark, schema, [row])
    target_df = create_df(spark, schema, [reordered_map_row])
    missing_df = sync.missing_rows(source_df, target_df)
    assert missing_df.count() == 0


def test_null_key_rows_are_written_to_rejects_once(source, target):
    source_table = stored(
        source,
        "pairs",
        KEY_VALUE_SCHEMA,
        [(1, "a"), (None, "b"), (None, "b")],
        PRIMARY_KEY_RULES,
    )
    target_table = stored(target, "pairs", KEY_VALUE_SCHEMA)
    reports = [
        sync.sync_table(source_table, target, rejects="rejects") for _ in range(2)
    ]
    assert [(report.synced_rows, report.rejected_rows) for report in reports] == [
        (1, 2),
        (0, 2),
    ]
    assert (to_multiset(target_table), to_multiset(target.read("rejects"))) == (
        to_multiset([(1, "a")]),
        to_multiset([(None, "b")] * 2),
    )


@pytest.mark.parametrize("rules", [PRIMARY_KEY_RULES, TableRules()], ids=["key", "row"])
def test_interrupted_sync_resumes_and_preserves_duplicates(source, target, rules):
    rows = [(k, v) for k in range(60) for v in ("a", "a", "b")]
    source_table = stored(source, "pairs", KEY_VALUE_SCHEMA, rows, rules)
    target_table = stored(target, "pairs", KEY_VALUE_SCHEMA)

    def crash(_synced_rows):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        sync.sync_table(source_table, target, commits=4, after_commit=crash)
    committed_rows = target_table.read().count()
    assert 0 < committed_rows < len(rows)
    assert (
        sync.sync_table(source_table, target, commits=3).synced_rows
        == len(rows) - committed_rows
    )
    assert to_multiset(target_table) == to_multiset(rows)


def test_syncs_all_tables_in_endpoint(source, target):
    stored(source, "keyed", KEY_VALUE_SCHEMA, [(1, "a"), (2, "b")], PRIMARY_KEY_RULES)
    stored(source, "keyless", KEY_VALUE_SCHEMA, [(1, "a")])
    stored(target, "keyed", KEY_VALUE_SCHEMA, [(1, "old")])
    assert sync.sync_tables(source, target) == [
        sync.SyncReport("keyed", "key", False, 1),
        sync.SyncReport("keyless", "row", True, 1),
    ]
    assert [report.synced_rows for report in sync.sync_tables(source, target)] == [0, 0]


@pytest.mark.parametrize(("size", "batches"), [(0, 0), (1000, 1), (1001, 2)])
def test_preview_counts_batches(spark, size, batches):
    preview_df = sync.preview_sync(spark.range(size), spark.range(-5, 0), ["id"])
    assert tuple(preview_df.first()) == (size, 5, size, batches, size == 0)
