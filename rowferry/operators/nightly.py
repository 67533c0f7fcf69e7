"""Nightly job on the second server: sync inbound lines, take a snapshot and back up its rows."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from rowferry.functions.sql_text import literal
from rowferry.operators.export import export_rows
from rowferry.operators.snapshot import (
    STOCK_DATE_LAG,
    MasterData,
    StockScope,
    take_snapshot,
)
from rowferry.operators.sync import sync_table
from rowferry.runtime.files import Location, HadoopPath
from rowferry.sources.endpoint import Endpoint
from rowferry.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NightlyCloseReport:
    """Row counts per stage, including stages completed by an earlier attempt.

    ``backup`` is ``None`` if the snapshot is empty.
    """

    synced_rows: int
    snapshot_rows: int
    exported_rows: int
    backup: str | None


def run_nightly_close(
    lines_table: Table,
    target: Endpoint,
    master_data: MasterData,
    history_table: Table,
    backup_root: Location,
    *,
    scope: StockScope,
    run_time: datetime,
    after_stage: Callable[[str], None] = lambda stage: None,
) -> NightlyCloseReport:
    """Run the sync, snapshot and backup stages in order, stopping at the first failure.

    Rerun with the same ``run_time`` to resume an interrupted run. Each stage is atomic and is
    skipped if its output already exists, so retries are idempotent.

    Args:
        after_stage: Callback invoked with ``sync``, ``snapshot`` and ``backup`` after the
            corresponding stage. It may raise to abort the run.
    """
    run_dir = HadoopPath.at(target.spark, backup_root) / f"{run_time:%Y-%m-%dT%H-%M-%S}"
    checkpoint_path = run_dir / "_synced.json"
    backup_path = run_dir / history_table.name

    is_resumed = checkpoint_path.exists()
    if not is_resumed:
        synced_count = sync_table(lines_table, target).synced_rows
        checkpoint_path.write_text(
            json.dumps(
                {"synced_rows": synced_count, "last_id": history_table.highest("id")}
            )
        )
    checkpoint = json.loads(checkpoint_path.read_text())
    after_stage("sync")

    def read_snapshot_rows() -> DataFrame:
        stock_date = run_time - STOCK_DATE_LAG
        day_df = history_table.read_days("stock_date", [stock_date.date()])
        return day_df.filter(
            f"id > {checkpoint['last_id']} AND stock_date = {literal(stock_date)}"
        )

    snapshot_count = read_snapshot_rows().count() if is_resumed else 0
    if not snapshot_count:
        snapshot_count = take_snapshot(
            target.read(lines_table.name), master_data, history_table, scope, run_time
        )
    after_stage("snapshot")

    exported_count = snapshot_count
    if snapshot_count and not backup_path.exists():
        exported_count = export_rows(read_snapshot_rows(), backup_path).rows
    after_stage("backup")

    output_path = str(backup_path) if exported_count else None
    report = NightlyCloseReport(
        checkpoint["synced_rows"], snapshot_count, exported_count, output_path
    )
    log.info("%s", report)
    return report
