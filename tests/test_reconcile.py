"""Tests for table reconciliation, key validation and ID assignment."""

import pytest
from pyspark.sql.functions import asc_nulls_last

from rowferry import TableRules
from rowferry.operators import keys, reconcile
from tests.support import to_multiset, create_df, stored

ROWS = "id bigint, a string, b string"
SOURCE_ROWS = [(-1, "x", "y"), (1, None, None), (2, "", "y"), (17, "new", None)]
TARGET_ROWS = [(1, None, None), (2, None, "Y"), (17, "new", "old"), (300, "gone", None)]
PRIMARY_KEY_RULES = TableRules(primary_key=("id",))


def test_diff_by_key_reports_changed_columns(spark):
    diff_df = reconcile.diff_by_key(
        create_df(spark, ROWS, SOURCE_ROWS), create_df(spark, ROWS, TARGET_ROWS), ["id"]
    )
    assert to_multiset(diff_df) == to_multiset(
        [
            (-1, "missing", None),
            (2, "changed", "a,b"),
            (17, "changed", "b"),
            (300, "extra", None),
        ]
    )


def test_range_diff_narrows_down_to_differing_ids(spark):
    source_df, target_df = (
        create_df(spark, ROWS, [*rows, (40, "same", None)])
        for rows in (SOURCE_ROWS, TARGET_ROWS)
    )
    assert to_multiset(
        reconcile.find_differing_ranges(source_df, target_df, "id", levels=2)
    ) == to_multiset(
        [
            *[(1, -256, 256, 1, 0), (1, 0, 256, 4, 4), (1, 256, 256, 0, 1)],
            *[
                (2, -16, 16, 1, 0),
                (2, 0, 16, 2, 2),
                (2, 16, 16, 1, 1),
                (2, 288, 16, 0, 1),
            ],
        ]
    )
    assert not to_multiset(reconcile.find_differing_ranges(source_df, source_df, "id"))


def test_control_totals_detect_content_mismatch_despite_equal_counts_and_sums(spark):
    cases = {
        "reordered": ([("a", "b"), (None, None)], [(None, None), ("a", "b")], True),
        "null moved": ([(None, "a")], [("a", None)], False),
        "null or empty": ([(None, "a")], [("", "a")], False),
        "boundary moved": ([("ab", "c")], [("a", "bc")], False),
        "values swapped": ([("a", "x"), ("b", "y")], [("a", "y"), ("b", "x")], False),
        "pairs cancel": ([("a", "a")] * 2, [("b", "b")] * 2, False),
    }
    source_df, target_df = (
        create_df(
            spark,
            "slice string, a string, b string, qty int",
            [(name, *row, 1) for name, case in cases.items() for row in case[side]],
        )
        for side in (0, 1)
    )
    totals_df = reconcile.compute_control_totals(
        source_df, target_df, {"slice": "slice"}, "qty"
    )
    assert dict(totals_df.select("slice", "same_rows").collect()) == {
        name: should_match for name, (*_, should_match) in cases.items()
    }


def test_extra_target_keys_do_not_mask_missing_keys(spark):
    source_df = spark.range(600_000).selectExpr("IF(id = 0, NULL, id % 300000) AS k")
    estimate = reconcile.estimate_missing_keys(
        source_df, spark.range(100_000, 400_000).toDF("k"), ["k"]
    ).first()
    assert (estimate.source_rows, estimate.target_rows) == (600_000, 300_000)
    assert (estimate.source_keys, estimate.target_keys) == pytest.approx(
        (300_000, 300_000), rel=0.01
    )
    assert estimate.missing_keys == pytest.approx(100_000, abs=4000)


def test_key_violations_distinguish_duplicate_rows_from_conflicts(spark):
    rows = [
        (1, "a", None),
        *[(2, "a", None)] * 2,
        (3, "a", None),
        (3, "a", ""),
        (None, "", ""),
    ]
    assert to_multiset(
        keys.find_key_violations(create_df(spark, ROWS, rows), ["id"])
    ) == to_multiset(
        [(2, 2, 1, "repeated_row"), (3, 2, 2, "conflict"), (None, 1, 1, "null_key")]
    )


def test_unique_index_is_case_insensitive_for_ascii_only_and_ignores_nulls(spark):
    values = ["a", "A", "a", "a ", "é", "É", "", "", None, None]
    df = create_df(spark, ROWS, [(0, value, "x") for value in values])
    assert tuple(keys.check_unique_index(df, ["a", "b"]).first()) == (
        10,
        2,
        2,
        3,
        False,
    )
    assert tuple(keys.check_unique_index(df.limit(0), ["a"]).first()) == (
        0,
        0,
        0,
        0,
        True,
    )


def test_only_conflicts_introduced_by_sync_are_reported(spark):
    source_df = create_df(
        spark, ROWS, [(1, "p", None), (3, "P", "n"), (4, None, "N"), (5, None, "z")]
    )
    target_df = create_df(spark, ROWS, [(1, "p", "old"), (2, None, "old")])
    assert to_multiset(
        keys.find_sync_conflicts(source_df, target_df, "id", ["a", "b"])
    ) == to_multiset([("a", "p", 1, 1, 3), ("b", "n", 0, 2, 3)])


@pytest.mark.parametrize("partitions", [1, 13])
def test_assigned_ids_are_consecutive_regardless_of_partitioning(
    spark, target, partitions
):
    table = stored(target, "t", "id bigint", [(2**40,), (5,)])
    range_df = spark.range(900, numPartitions=partitions)
    input_df = range_df.selectExpr("IF(id % 3 = 0, NULL, id % 7) AS v")
    result_df = keys.assign_ids(input_df, table, "id", [asc_nulls_last("v")])
    expected_values = sorted(n % 7 for n in range(900) if n % 3) + [None] * 300
    assert to_multiset(result_df) == to_multiset(enumerate(expected_values, 2**40 + 1))
