"""Tests for the stock snapshot, snapshot audits and the nightly close."""

from dataclasses import replace
from datetime import date, datetime, time
from decimal import Decimal

import pytest

from rowferry import StockScope, TableRules, errors
from rowferry.operators import snapshot, snapshot_audit
from rowferry.operators.nightly import run_nightly_close
from tests.stock_rows import LINES_SCHEMA, line, make_master_data, create_history_table
from tests.support import to_multiset, read_data_files, create_df, stored

SCOPE = StockScope("ORG1", ["W0"], "C1")
RUN_TIME = datetime(2025, 11, 25, 2)


@pytest.fixture(scope="module")
def masters(spark):
    return make_master_data(spark)


@pytest.fixture(scope="module")
def lines(spark):
    rows = [line("A", 2), line("A", None), line("A", warehouse="W9")]
    rows += [
        line(sku)
        for sku in ("TWICE", "UNKNOWN", "NOWHERE", "CASES", "NO_PACK", "a", None)
    ]
    rows += [line(sku, customer="C2") for sku in ("BORROWS", "OWN_PACK")]
    return create_df(spark, LINES_SCHEMA, rows)


@pytest.mark.parametrize(
    ("scope", "units"),
    [
        (
            SCOPE,
            [("A", 20), ("A", None), ("TWICE", 10), ("TWICE", 10), ("BORROWS", 10)],
        ),
        (replace(SCOPE, active_only=True), [("A", 20), ("A", None), ("TWICE", 10)]),
        (
            StockScope(),
            [("A", 20), ("A", None), ("A", 10), *[("TWICE", 10)] * 2, ("OWN_PACK", 7)],
        ),
        (StockScope(organization="ORG2"), []),
        (StockScope(warehouses=[]), []),
    ],
)
def test_snapshot_filters_lines_by_scope(lines, masters, scope, units):
    snapshot_df = snapshot.snapshot_rows(lines, masters, scope, RUN_TIME)
    assert to_multiset(snapshot_df.select("sku", "qty_each")) == to_multiset(units)
    filtered_df = snapshot.filter_by_scope(
        snapshot.join_lines_with_packs(lines, masters), scope
    )
    assert to_multiset(
        filtered_df.selectExpr("sku", "qty * units_per_pallet")
    ) == to_multiset(units)


def test_replace_day_does_not_rewrite_other_partitions(
    lines, masters, target, tmp_path
):
    partitioned_rules = replace(snapshot.HISTORY_RULES, day_column="stock_date")
    history = create_history_table(target, lines, masters, partitioned_rules)
    snapshot.take_snapshot(lines, masters, history, SCOPE, datetime(2025, 11, 20))
    other_day_files = read_data_files(tmp_path)
    for hour in (2, 9):
        run_time = RUN_TIME.replace(hour=hour)
        snapshot.take_snapshot(
            lines, masters, history, SCOPE, run_time, replace_day=True
        )
    assert to_multiset(history.read().groupBy("stock_date").count()) == to_multiset(
        [(datetime(2025, 11, 19), 5), (datetime(2025, 11, 24, 9), 5)]
    )
    snapshot.take_snapshot(
        lines.limit(0), masters, history, SCOPE, RUN_TIME, replace_day=True
    )
    assert read_data_files(tmp_path) == other_day_files


def test_backfill_uses_lines_as_of_each_missed_run(spark, masters, target):
    scan_times = [datetime(2025, 11, 2, 2), datetime(2025, 11, 2, 2, 0, 0, 1), None]
    lines_df = create_df(
        spark,
        LINES_SCHEMA,
        [line("A", qty, at=ts) for qty, ts in enumerate(scan_times, 1)],
    )
    history = create_history_table(target, lines_df, masters)
    history.append(
        create_df(spark, "stock_date timestamp_ntz", [(datetime(2025, 11, 2, 23),)])
    )
    period = {
        "first_day": date(2025, 11, 1),
        "last_day": date(2025, 11, 3),
        "run_at": time(2),
    }
    assert [
        snapshot.backfill(lines_df, masters, history, SCOPE, **period) for _ in range(2)
    ] == [3, 0]
    assert to_multiset(
        history.read().selectExpr("day(stock_date)", "qty_pallet")
    ) == to_multiset([(1, 1), (2, None), (3, 1), (3, 2)])


def test_excluded_stock_reports_first_failed_lookup(lines, masters):
    assert to_multiset(
        snapshot_audit.find_excluded_stock(lines, masters, SCOPE).select(
            "sku", "reason"
        )
    ) == to_multiset(
        [
            *[(sku, "no_sku") for sku in ("UNKNOWN", "a", None)],
            ("NOWHERE", "no_warehouse_row"),
            ("CASES", "no_pallet_pack"),
            ("NO_PACK", "no_pallet_pack"),
            ("OWN_PACK", "other_pack_owner"),
        ]
    )


def test_overcounted_stock_reports_duplicates_and_other_customers(lines, masters):
    overcounted_df = snapshot_audit.find_overcounted_stock(lines, masters, SCOPE)
    assert to_multiset(
        overcounted_df.select("sku", "copies", "snapshot_rows", "foreign_customer")
    ) == to_multiset([("TWICE", 2, 2, False), ("BORROWS", 1, 1, True)])


def test_hot_key_in_both_master_tables_fans_out_only_for_matching_lines(spark, masters):
    def duplicate_rows(df, num_copies):
        copies_expr = f"decode(sku, 'A', {num_copies}, 'TWICE', 200000, 1)"
        return df.selectExpr("*", f"explode(sequence(1, {copies_expr})) AS copy").drop(
            "copy"
        )

    skewed_masters = replace(
        masters,
        sku_master=duplicate_rows(masters.sku_master, 300),
        sku_warehouse=duplicate_rows(masters.sku_warehouse, 500),
    )
    snapshot_df = snapshot.snapshot_rows(
        create_df(spark, LINES_SCHEMA, [line("A")]), skewed_masters, SCOPE, RUN_TIME
    )
    assert snapshot_df.count() == 300 * 500


def test_max_quantities_do_not_overflow(spark, masters):
    max_qty = Decimal("999999999999999.999")
    packs_df = masters.pack_details.selectExpr("* EXCEPT (qty)", f"{2**31 - 1} AS qty")
    lines_df = create_df(spark, LINES_SCHEMA, [line("A", max_qty)])
    snapshot_df = snapshot.snapshot_rows(
        lines_df, replace(masters, pack_details=packs_df), SCOPE, RUN_TIME
    )
    assert snapshot_df.first().qty_each == max_qty * (2**31 - 1)


@pytest.mark.parametrize("last_stage", ["sync", "snapshot", "backup"])
def test_nightly_close_resumes_without_duplicates(
    source, target, masters, tmp_path, last_stage
):
    lines_table = stored(source, "lines", LINES_SCHEMA, [line("A"), line("TWICE")])
    history = create_history_table(target, lines_table.read(), masters)
    close_args = (lines_table, target, masters, history, tmp_path / "backups")

    def crash(stage):
        if stage == last_stage:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        run_nightly_close(
            *close_args, scope=SCOPE, run_time=RUN_TIME, after_stage=crash
        )
    report = run_nightly_close(*close_args, scope=SCOPE, run_time=RUN_TIME)
    assert (report.synced_rows, report.snapshot_rows, report.exported_rows) == (2, 3, 3)
    backup_count = sum(
        content.count(b"\n") - 1
        for content in read_data_files(tmp_path / "backups").values()
    )
    assert (target.read("lines").count(), history.read().count(), backup_count) == (
        2,
        3,
        3,
    )


def test_backup_is_skipped_if_snapshot_fails(source, target, masters, tmp_path):
    lines_table = stored(source, "lines", LINES_SCHEMA, [line("A"), line("A", None)])
    rules = TableRules(not_null=("qty_each",), auto_id="id")
    history = create_history_table(target, lines_table.read(), masters, rules)
    with pytest.raises(errors.NotNullViolation):
        run_nightly_close(
            lines_table,
            target,
            masters,
            history,
            tmp_path / "out",
            scope=SCOPE,
            run_time=RUN_TIME,
        )
    assert not to_multiset(history) and not read_data_files(tmp_path / "out")
