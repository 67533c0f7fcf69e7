"""Archive past months of a growing table to CSV.

Each month is exported, verified against the table, and only then deleted. Every step is atomic,
so the job can be safely restarted after an interruption at any point.
"""

import logging
from calendar import monthrange
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from rowferry.errors import BackupMismatch
from rowferry.functions.csv_text import encode_record, header_line
from rowferry.functions.sql_text import literal, quoted
from rowferry.operators.export import export_rows
from rowferry.runtime.files import Location, HadoopPath
from rowferry.runtime.scratch import ScratchDir
from rowferry.sources.csv_reader import read_records
from rowferry.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ArchiveReport:
    """The months and row count archived by one run, and the row count remaining in the table."""

    months: tuple[str, ...]
    archived_rows: int
    kept_rows: int


def archive_months(
    table: Table,
    time_column: str,
    output: Location,
    *,
    before: date,
    after_writing: Callable[[str], None] | None = None,
) -> ArchiveReport:
    """Archive every month earlier than the month of ``before`` to ``<output>/<yyyy-MM>``.

    Partition the table by day on ``time_column`` so that archiving a month scans only its own rows.
    Rows with a null timestamp are not archived. An existing month directory is never overwritten.

    Args:
        after_writing: Called with each month after export and before deletion. May raise to abort.

    Raises:
        BackupMismatch: If a month's directory does not exactly match the table's rows for that
            month, e.g. because it is corrupt or stale. The rows are then not deleted.
    """
    output_dir = HadoopPath.at(table.endpoint.spark, output)
    time_expr = quoted(time_column)
    output_dir.make_folder()
    past_df = table.read().filter(f"{time_expr} < {literal(before.replace(day=1))}")
    month_starts = (
        past_df.selectExpr(f"trunc(date({time_expr}), 'MM')").distinct().collect()
    )

    archived_counts = {}
    for (start,) in sorted(month_starts):
        month = start.isoformat()[:7]
        days = [
            start.replace(day=day + 1)
            for day in range(monthrange(start.year, start.month)[1])
        ]
        month_df = table.read_days(time_column, days)
        month_dir = output_dir / month
        if not month_dir.exists():
            export_rows(month_df, month_dir)
        if after_writing:
            after_writing(month)
        archived_counts[month] = _verify_archived_rows(month_df, month_dir)
        table.replace_days(month_df.limit(0), time_column, days)
    report = ArchiveReport(
        tuple(archived_counts), sum(archived_counts.values()), table.count()
    )
    log.info("%s", report)
    return report


def _verify_archived_rows(df: DataFrame, folder: HadoopPath) -> int:
    """Verify that the archived headers and records exactly match ``df``; return the row count."""

    def hash_records(
        records_df: DataFrame, header: str, text: str, sign: int
    ) -> DataFrame:
        digest = rf"unhex(sha2(concat({header}, '\n', {text}), 256)) AS digest"
        return records_df.selectExpr(
            digest, f"{sign} AS balance", f"{int(sign > 0)} AS stored"
        )

    expected_df = hash_records(
        df, literal(header_line(df.schema)), encode_record(df.schema), 1
    )
    with ScratchDir.temporary(folder.spark) as scratch:
        archived_df = read_records(folder.spark, [folder], scratch=scratch).filter(
            "line_no > 1"
        )
        totals_df = (
            expected_df.union(hash_records(archived_df, "header_line", "text", -1))
            .groupBy("digest")
            .sum()
        )
        mismatch_count, row_count = totals_df.selectExpr(
            "count_if(`sum(balance)` != 0)", "sum(`sum(stored)`)"
        ).first()
    if mismatch_count:
        raise BackupMismatch(
            f"{mismatch_count} records differ between {folder} and the table"
        )
    return row_count
