"""Tests that primary key validation limits full-row comparisons without affecting the result."""

import pytest
from pyspark.sql.functions import col, udf

from rowferry.operators.keys import find_key_violations
from tests.support import to_multiset, get_executed_plan, create_df, settings

ROW_COUNT = 20_000
LINES_SCHEMA = "doc bigint, line int, a string, b string"
KEY_COLUMNS = ["doc", "line"]


def test_full_row_comparison_is_mostly_limited_to_duplicate_keys(spark, as_if_huge):
    compared_rows = spark.sparkContext.accumulator(0)

    @udf("string")
    def track_evaluation(value):
        compared_rows.add(1)
        return str(value)

    df = spark.range(ROW_COUNT + 200).select(
        (col("id") % ROW_COUNT).alias("k"), track_evaluation("id").alias("v")
    )
    violations_df = find_key_violations(df, ["k"])
    assert to_multiset(violations_df) == to_multiset(
        [(k, 2, 2, "conflict") for k in range(200)]
    )
    assert 400 <= compared_rows.value < 600
    assert "Broadcast" not in get_executed_plan(violations_df)


def test_only_key_columns_are_read_when_there_are_no_violations(spark):
    df = spark.range(ROW_COUNT).selectExpr(
        "id AS k", "string(raise_error('read')) AS v"
    )
    assert not to_multiset(find_key_violations(df, ["k"]))


def test_bloom_filter_is_skipped_for_fully_duplicated_table(spark):
    df = spark.range(100).selectExpr("id AS k", "'v' AS v")
    violations_df = find_key_violations(df.union(df), ["k"])
    assert to_multiset(violations_df) == to_multiset(
        [(k, 2, 1, "repeated_row") for k in range(100)]
    )
    assert "might_contain" not in get_executed_plan(violations_df)


def test_empty_table_has_no_violations(spark):
    violations_df = find_key_violations(create_df(spark, LINES_SCHEMA), KEY_COLUMNS)
    assert violations_df.columns == [
        *KEY_COLUMNS,
        "row_count",
        "distinct_rows",
        "problem",
    ] and not to_multiset(violations_df)


@pytest.mark.parametrize(
    "filter_bits", [2**20, 512, 64], ids=["roomy", "crowded", "too small"]
)
def test_nulls_duplicates_and_hot_key_are_counted_for_any_bloom_filter_size(
    spark, filter_bits
):
    rows = [
        *[(doc, 1, "once", None) for doc in range(1000)],
        *[(doc, 2, "twice", None) for doc in range(150)] * 2,
        *[(7, 3, str(i % 100), None) for i in range(400)],
        *[(None, None, None, None)] * 2,
        *[(None, 1, "a", "b"), (1, None, "a", "b"), (1, None, "A", "b")],
        *[(8, 3, None, "a"), (8, 3, "a", None), (8, 3, "a", ""), (8, 3, "a ", "")],
    ]
    with settings(
        spark, {"spark.sql.optimizer.runtime.bloomFilter.maxNumBits": filter_bits}
    ):
        actual = to_multiset(
            find_key_violations(
                create_df(spark, LINES_SCHEMA, rows).repartition(5), KEY_COLUMNS
            )
        )
    assert actual == to_multiset(
        [
            *[(doc, 2, 2, 1, "repeated_row") for doc in range(150)],
            (7, 3, 400, 100, "conflict"),
            (None, None, 2, 1, "null_key"),
            (None, 1, 1, 1, "null_key"),
            (1, None, 2, 2, "null_key"),
            (8, 3, 4, 4, "conflict"),
        ]
    )


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ("double('0.0')", "double('-0.0')"),
        ("double('NaN')", "double('Infinity') - double('Infinity')"),
        ("'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE"),
        ("array('e' COLLATE UNICODE_CI_AI)", "array('É' COLLATE UNICODE_CI_AI)"),
        ("array(map(1, 2, 3, 4))", "array(map(3, 4, 1, 2))"),
    ],
)
def test_equivalent_key_representations_are_treated_as_duplicates(spark, first, second):
    key_expr = f"IF(id = 0, {first}, {second}) AS `the code`"
    df = spark.range(11).selectExpr("id % 10 AS k", key_expr, "id")
    violations_df = find_key_violations(df, ["k", "the code"]).drop("the code")
    assert to_multiset(violations_df) == to_multiset([(0, 2, 2, "conflict")])
