"""Tests for export size estimates, data profiling and split points for partial reads."""

import json
from datetime import datetime

import numpy as np
import pytest

from rowferry.operators import estimate, profile
from tests.support import to_multiset, create_df

SAMPLE_TEXTS = ['a"\\\n\x01\x7f', "é📦 ", "", None, "x" * 300]


def test_estimate_measures_json_in_utf16_code_units(spark):
    timestamp = datetime(2026, 3, 14, 8, 5)
    df = create_df(
        spark,
        "t string, at timestamp_ntz",
        [(text, timestamp) for text in SAMPLE_TEXTS],
    )
    records = ({"t": text, "at": "2026-03-14T08:05:00.000Z"} for text in SAMPLE_TEXTS)
    compact_json = "".join(
        json.dumps(row, ensure_ascii=False, separators=",:") for row in records
    )
    code_units = len(compact_json.encode("utf-16-be")) // 2
    assert tuple(estimate.estimate_export(df).first()) == (
        (5, code_units / 5, (3 * code_units + 1) // 2, 80_000, 5 / 80_000, False)
    )
    assert not to_multiset(estimate.estimate_export(df.limit(0)))


@pytest.mark.parametrize(
    ("size", "rate", "is_large"),
    [
        (99_999, 80_000, False),
        (10**5, 60_000, False),
        (10**6, 40_000, False),
        (10**7, 20_000, True),
    ],
)
def test_larger_exports_have_lower_throughput_and_are_flagged(
    spark, size, rate, is_large
):
    result = estimate.estimate_export(
        spark.range(size).selectExpr("repeat('x', 99) AS t")
    ).first()
    assert (result.rows_per_second, result.is_large) == (rate, is_large)


def test_fitted_model_outperforms_fixed_factor_on_holdout(spark):
    df = spark.range(400).selectExpr("id", """repeat('é"', int(id * 7 % 50)) AS t""")
    fit = estimate.fit_size_model(df.filter("id % 4 > 0")).first()
    holdout_df = df.filter("id % 4 = 0")
    actual_bytes = estimate.measure_export(holdout_df).first().estimated_bytes
    fitted_bytes, fixed_bytes = (
        estimate.estimate_export(holdout_df, model).first().estimated_bytes
        for model in (estimate.SizeModel(fit.slope, fit.intercept), None)
    )
    assert (
        abs(fitted_bytes - actual_bytes)
        < 0.01 * actual_bytes
        < abs(fixed_bytes - actual_bytes)
    )
    assert fit.model_rmse < fit.fixed_factor_rmse


def test_size_model_has_zero_slope_for_equal_width_rows(spark):
    fit = estimate.fit_size_model(
        create_df(spark, "t string", [("a",), ("é",)])
    ).first()
    assert (fit.slope, fit.intercept, fit.model_rmse) == (0, 4.5, 0.5)


def test_column_fit_counts_code_points_and_checks_both_int_bounds(spark):
    rows = [("📦" * 255, 2**31 - 1, None, 1.0), ("x" * 256, -(2**31) - 1, None, 1.0)]
    df = create_df(spark, "t string, n bigint, e string, w double", rows)
    assert to_multiset(profile.column_fit(df)) == to_multiset(
        [
            ("t", "VARCHAR(255)", 256, 1),
            ("n", "INT", 2**31 - 1, 1),
            ("e", "VARCHAR(255)", None, 0),
        ]
    )


def test_backup_losses_are_counted_per_column(spark):
    whole_second = datetime(1960, 1, 1)
    fractional_second = datetime(1960, 1, 1, 0, 0, 0, 1)
    df = create_df(
        spark,
        "t string, at timestamp_ntz",
        [("", whole_second), (" ", fractional_second), ("a\r", None)],
    )
    assert to_multiset(profile.backup_losses(df)) == to_multiset(
        [("t", 3, 1, 0, 1), ("at", 2, 0, 1, 0)]
    )


def test_split_points_are_accurate_with_many_duplicates(spark):
    df = spark.range(90_000, numPartitions=7).selectExpr(
        "IF(id % 3 = 0, 40000, id) AS v"
    )
    values = np.array([40_000 if n % 3 == 0 else n for n in range(90_000)])
    split_points = profile.compute_split_points(df, "v", 16).collect()
    assert [index for index, _ in split_points] == list(range(1, 16))
    for index, value in split_points:
        assert (
            (values < value).mean() - 0.001
            <= index / 16
            <= (values <= value).mean() + 0.001
        )
