"""Tests that streaming jobs write exactly once, regardless of where they fail."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rowferry import FolderEndpoint, MasterData, StockScope
from rowferry.operators.restore import REJECTS_SCHEMA
from rowferry.sources.folder import FolderTable
from rowferry.streaming import export
from rowferry.streaming.restore import restore_line_stream
from rowferry.streaming.runner import read_parquet_stream
from rowferry.streaming.stock import get_current_balance, maintain_live_balance
from rowferry.streaming.sync import sync_stream
from tests.stock_rows import LINES_SCHEMA, line, make_master_data
from tests.support import to_multiset, read_data_files, create_df, stored

KEY_VALUE_SCHEMA = "k int, v string"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes one Parquet file per batch and streams one file per trigger."""

    def write_batches(schema, *batches):
        for rows in batches:
            create_df(spark, schema, rows).coalesce(1).write.parquet(
                str(tmp_path / "in"), "append"
            )
        return read_parquet_stream(
            spark, tmp_path / "in", create_df(spark, schema).schema, 1
        )

    return write_batches


@contextmanager
def crash_after(monkeypatch, owner, name, call):
    """Fail the stream right after the patched function completes call number `call` (1-based)."""
    original = getattr(owner, name)
    call_counter = count(1)

    def call_then_crash(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == call:
            raise InterruptedError("crash")
        return result

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(owner, name, call_then_crash)
        yield


def test_running_stream_syncs_appended_rows(spark, source, target, tmp_path):
    source_table = stored(source, "pairs", KEY_VALUE_SCHEMA, [(1, "a")])
    target_table = stored(target, "pairs", KEY_VALUE_SCHEMA)
    stream_df = read_parquet_stream(
        spark, tmp_path / "source" / "pairs", source_table.schema, 100
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            sync_stream,
            stream_df,
            target_table,
            ["k"],
            tmp_path / "state",
            every="1 second",
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            source_table.append(
                create_df(spark, KEY_VALUE_SCHEMA, [(1, "again"), (2, "b")])
            )
            # The first call may return after a source poll that started before the append.
            for _ in range(2):
                query.processAllAvailable()
        finally:
            query.stop()
    assert (future.result().rows, to_multiset(target_table)) == (
        2,
        to_multiset([(1, "a"), (2, "b")]),
    )


@pytest.mark.parametrize("crashing", ["pairs", "rejects"])
def test_lines_are_buffered_until_header_arrives(
    deliver, target, tmp_path, monkeypatch, crashing
):
    tables = {
        "pairs": stored(target, "pairs", KEY_VALUE_SCHEMA, [(1, "a")]),
        "rejects": target.create("rejects", REJECTS_SCHEMA),
    }
    # The malformed lines are synthetic test data.
    stream_df = deliver(
        "file_id bigint, line_no bigint, line_text string",
        [(1, 2, "a,1"), (1, 3, "short"), (2, 1, "k"), (3, 2, "no header ever")],
        [(1, 1, "v,k"), (1, 4, "a,1"), (2, 2, "2")],
        [(1, 5, "e,5")],
    )
    with crash_after(monkeypatch, tables[crashing], "append", call=2):
        restore_line_stream(stream_df, *tables.values(), tmp_path / "checkpoint")
    for _ in range(2):
        restore_line_stream(
            stream_df, *tables.values(), tmp_path / "checkpoint", final=True
        )
    assert to_multiset(tables["pairs"]) == to_multiset(
        [(1, "a")] * 3 + [(2, None), (5, "e")]
    )
    assert to_multiset(
        tables["rejects"].read().select("file_id", "line_no", "reason")
    ) == to_multiset([("1", 3, "malformed"), ("3", 2, "refused")])


@pytest.mark.parametrize("step", ["write_parts_by_period", "move_parts"])
def test_rows_are_exported_exactly_once_to_monthly_partitions(
    deliver, tmp_path, monkeypatch, step
):
    january = (datetime(2026, 1, 31, 23),)
    march = (datetime(2026, 3, 1),)
    stream_df = deliver(
        "at timestamp_ntz", [march, january, (None,)], [january, january]
    )
    with crash_after(monkeypatch, export, step, call=1):
        export.export_stream(stream_df, "at", tmp_path / "out", tmp_path / "checkpoint")
    export.export_stream(stream_df, "at", tmp_path / "out", tmp_path / "checkpoint")
    output_files = read_data_files(tmp_path / "out")
    lines_by_file = {
        name: content.decode().splitlines() for name, content in output_files.items()
    }
    assert {lines[0] for lines in lines_by_file.values()} == {"at"}
    assert [
        (name.split("/")[0], text)
        for name, lines in lines_by_file.items()
        for text in lines[1:]
    ] == [
        *[("2026-01", '"2026-01-31 23:00:00"')] * 3,
        ("2026-03", '"2026-03-01 00:00:00"'),
        ("unknown", ""),
    ]


def test_balance_is_updated_after_each_batch(
    spark, deliver, target, tmp_path, monkeypatch
):
    earlier = datetime(2025, 1, 1)
    later = datetime(2025, 11, 1)
    stream_df = deliver(
        LINES_SCHEMA,
        [line("A", 2, at=later)],
        [line("A", 1, at=earlier), line("TWICE", None)],
    )
    masters = make_master_data(spark)
    scope = StockScope(pack_owner="C1")

    def read_balance():
        balance_df = get_current_balance(target.table("live"))
        return to_multiset(
            balance_df.drop("organization_id", "warehouse_id", "customer_id")
        )

    with crash_after(monkeypatch, FolderTable, "append", call=1):
        maintain_live_balance(
            stream_df, masters, scope, target, "live", tmp_path / "checkpoint"
        )
    assert read_balance() == to_multiset([("A", 1, Decimal(2), Decimal(20), later)])
    maintain_live_balance(
        stream_df, masters, scope, target, "live", tmp_path / "checkpoint"
    )
    assert read_balance() == to_multiset(
        [("A", 2, Decimal(3), Decimal(30), later), ("TWICE", 2, None, None, None)]
    )


def test_batch_writes_only_changed_totals(spark, deliver, target, tmp_path):
    sku_lines = [line(f"S{i}", 1) for i in range(200)]
    stream_df = deliver(LINES_SCHEMA, sku_lines, *[sku_lines[:20]] * 19)
    skus_df = create_df(spark, LINES_SCHEMA, sku_lines)
    pack_exprs = (
        "organization_id",
        "customer_id",
        "'P' AS pack_id",
        "'PL' AS pack_uom",
        "9 AS qty",
    )
    masters = MasterData(
        sku_master=skus_df.selectExpr("*", "'Y' AS active_flag"),
        sku_warehouse=skus_df.selectExpr("*", "'P' AS pack_id"),
        pack_details=skus_df.selectExpr(*pack_exprs).distinct(),
    )
    report = maintain_live_balance(
        stream_df, masters, StockScope(), target, "live", tmp_path / "state"
    )
    rows_written = sum(
        pq.read_metadata(f).num_rows for f in tmp_path.glob("target/**/*.parquet")
    )
    assert report.batches == 20 and report.rows == rows_written == 200 + 19 * 20
    balance_df = get_current_balance(target.table("live"))
    assert to_multiset(balance_df.select("row_count")) == {(20,): 20, (1,): 180}


def test_stale_totals_are_compacted_across_runs(spark, deliver, target, tmp_path):
    masters = make_master_data(spark)
    scope = StockScope(pack_owner="C1")
    deliver(LINES_SCHEMA, [line("A", 2), line("TWICE", 1)])
    for _ in range(2):
        stream_df = deliver(LINES_SCHEMA, *[[line("A", 1)]] * 3)
        maintain_live_balance(
            stream_df, masters, scope, target, "live", tmp_path / "checkpoint"
        )
    table = target.table("live")
    assert table.count() == 3
    assert to_multiset(
        get_current_balance(table).select("sku", "row_count")
    ) == to_multiset([("A", 7), ("TWICE", 2)])


def test_buffered_lines_are_removed_from_state_once_processed(
    spark, deliver, target, tmp_path
):
    """Each batch contains a data line from one file and the header of the previous file."""
    batches = [[(i + 1, 2, str(i)), (i, 1, "k")] for i in range(20)]
    stream_df = deliver("file_id bigint, line_no bigint, line_text string", *batches)
    table = stored(target, "pairs", KEY_VALUE_SCHEMA)
    rejects = target.create("rejects", REJECTS_SCHEMA)
    assert (
        restore_line_stream(stream_df, table, rejects, tmp_path / "checkpoint").rows
        == 19
    )
    state = FolderEndpoint(spark, tmp_path / "checkpoint" / "state")
    assert to_multiset(state.read("waiting_lines")) == to_multiset([(20, 2, "19")])
