"""Tests for stock history reports, using data with a rerun on day 2 and a missed run on day 3."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from rowferry.operators import history
from tests.support import to_multiset, create_df

HISTORY_SCHEMA = """stock_date timestamp_ntz, sortir_id bigint, pallet_id string, qty_pallet decimal(18,3),
    qty_each decimal(28,3), sortir_line_id int, organization_id string, warehouse_id string,
    customer_id string, sku string"""


def row(day, hour, sortir_id, pallet_id, qty):
    decimal_qty = qty and Decimal(qty)
    return (
        datetime(2025, 9, day, hour),
        sortir_id,
        pallet_id,
        decimal_qty,
        decimal_qty,
        1,
        "O",
        "W",
        "C",
        "S",
    )


SUPERSEDED_ROWS = [row(2, 2, 1, "P1", 5), row(2, 2, 3, "P3", 1)]
KEPT = [
    *(row(1, 2, 1, "P1", 5), row(1, 2, 2, "P2", None)),
    *(row(2, 9, 1, "P1", 2), row(2, 9, 1, "P1", 2)),
    *(row(4, 2, 1, "P1", 4), row(4, 2, 2, "P2", 1), row(4, 2, None, None, None)),
]
DAY = {day: date(2025, 9, day) for day in range(1, 5)}


@pytest.fixture(scope="module")
def rows(spark):
    return create_df(spark, HISTORY_SCHEMA, SUPERSEDED_ROWS + KEPT)


def test_daily_balance_uses_latest_run_per_day(rows):
    columns = ("stock_day", "line_count", "pallet_labels", "qty_each")
    balance_df = history.daily_balance(rows).select(*columns)
    assert to_multiset(balance_df) == to_multiset(
        [(DAY[1], 2, 2, 5), (DAY[2], 2, 1, 4), (DAY[4], 3, 2, 5)]
    )


def test_daily_changes_skip_days_without_a_run(rows):
    assert to_multiset(history.compute_daily_changes(rows)) == to_multiset(
        [
            (DAY[2], 1, 1, "changed", 5, 4),
            (DAY[2], 2, 1, "left", 0, None),
            (DAY[4], 2, 1, "arrived", None, 1),
        ]
    )


def test_dwell_period_ends_only_when_pallet_is_absent_on_a_snapshot_day(rows):
    assert to_multiset(
        history.compute_dwell_periods(rows).drop("warehouse_id")
    ) == to_multiset(
        [
            ("P1", DAY[1], DAY[4], 3, 4, True),
            ("P2", DAY[1], DAY[1], 1, 1, False),
            ("P2", DAY[4], DAY[4], 1, 1, True),
            ("P3", DAY[2], DAY[2], 1, 1, False),
        ]
    )


def test_run_audit_covers_every_date(rows):
    assert to_multiset(history.audit_daily_runs(rows)) == to_multiset(
        [
            (DAY[1], 1, 2, 0, "ok"),
            (DAY[2], 2, 4, 2, "rerun"),
            (DAY[3], 0, 0, 0, "missed"),
            (DAY[4], 1, 3, 0, "ok"),
        ]
    )
    assert not to_multiset(history.audit_daily_runs(rows.limit(0)))
