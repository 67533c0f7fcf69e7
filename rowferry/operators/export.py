"""Export rows to a directory of CSV files, each with a header line.

Files are written to a hidden staging directory next to the output and moved into place once all
are complete. An export that fails, or is rejected as empty, therefore never modifies the output.
"""

import json
import logging
import math
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowferry.errors import ConfigurationError, EmptyResult, OutputExists
from rowferry.functions.csv_text import header_line
from rowferry.functions.dates import UTC
from rowferry.functions.sql_text import all_of, literal, quoted
from rowferry.runtime.files import Location, HadoopPath, is_hidden
from rowferry.runtime.frames import map_concurrently
from rowferry.sources.csv_writer import (
    list_period_folders,
    write_parts,
    write_parts_by_period,
)
from rowferry.sources.endpoint import Endpoint
from rowferry.sources.table import build_date_predicate

log = logging.getLogger(__name__)

DEFAULT_CHUNK_ROWS = 10_000
MAX_CHUNK_ROWS = 100_000
UNKNOWN_PERIOD = "unknown"

_COMPLETED_DAYS_DIR = "_finished"


@dataclass(frozen=True)
class ExportReport:
    """Export metrics, measured from the written files."""

    output: str
    header: str
    rows: int
    files: int
    total_bytes: int
    seconds: float

    @property
    def data_bytes(self) -> int:
        """Total file size in bytes, excluding header lines."""
        return self.total_bytes - self.files * len(f"{self.header}\n".encode())

    @property
    def rows_per_second(self) -> int:
        return round(self.rows / self.seconds)


def export_rows(
    df: DataFrame,
    output: Location,
    *,
    rows_per_file: int = MAX_CHUNK_ROWS,
    overwrite: bool = False,
    allow_empty: bool = False,
    time_zone: str = UTC,
) -> ExportReport:
    """Write ``df`` to a new directory. Reading the files in name order preserves its sort order.

    Args:
        overwrite: Replace an existing output. The previous output is renamed, never deleted.
        allow_empty: Create an empty directory for empty input instead of raising ``EmptyResult``.
    """
    if rows_per_file < 1:
        raise ConfigurationError("A file holds at least one row")
    output_dir = HadoopPath.at(df.sparkSession, output)
    _check_output_available(output_dir, overwrite)
    start_time = time.monotonic()
    with output_dir.parent.temporary_child() as staging_dir:
        write_stats = write_parts(df, staging_dir, rows_per_file, time_zone)
        if not write_stats.rows and not allow_empty:
            raise EmptyResult("There are no rows to export")
        _publish_output(staging_dir, output_dir)
    seconds = time.monotonic() - start_time
    report = ExportReport(
        str(output_dir), header_line(df.schema), *astuple(write_stats), seconds
    )
    log.info("%s at %d rows/s", report, report.rows_per_second)
    return report


def export_query(
    endpoint: Endpoint,
    query: str,
    folder: Location,
    name: str | None = None,
    *,
    chunk_rows: int | None = None,
    split_column: str | None = None,
    overwrite: bool = False,
    allow_empty: bool = False,
    time_zone: str = UTC,
) -> ExportReport:
    """Export the result of a user-supplied SELECT to ``<folder>/<name>``.

    Args:
        name: Defaults to ``backup_<UTC time>.csv``, or ``large_backup_<UTC time>.csv`` if chunked.
        chunk_rows: Maximum number of records per file, from 1 to 100,000.
        split_column: Partition column for parallel database reads; see ``Endpoint.query``.
    """
    if chunk_rows is not None and not 1 <= chunk_rows <= MAX_CHUNK_ROWS:
        raise ConfigurationError(f"A chunk holds from 1 to {MAX_CHUNK_ROWS} rows")
    prefix = "backup" if chunk_rows is None else "large_backup"
    name = name or f"{prefix}_{datetime.now(timezone.utc):%Y-%m-%dT%H-%M-%S}.csv"
    return export_rows(
        endpoint.query(query, split_column),
        HadoopPath.at(endpoint.spark, folder) / name,
        rows_per_file=chunk_rows or MAX_CHUNK_ROWS,
        overwrite=overwrite,
        allow_empty=allow_empty,
        time_zone=time_zone,
    )


def backup_tables(
    endpoint: Endpoint,
    names: Sequence[str],
    folder: Location,
    *,
    overwrite: bool = False,
) -> dict[str, ExportReport]:
    """Export tables concurrently, each to ``<folder>/<name>``. Empty tables produce no files."""
    output_dir = HadoopPath.at(endpoint.spark, folder)
    for name in names:
        _check_output_available(output_dir / name, overwrite)

    def export_table(name: str) -> ExportReport:
        return export_rows(
            endpoint.read(name),
            output_dir / name,
            overwrite=overwrite,
            allow_empty=True,
        )

    return dict(
        zip(names, map_concurrently(endpoint.spark, export_table, names), strict=True)
    )


def export_by_day(
    df: DataFrame,
    time_column: str,
    output: Location,
    *,
    waves: int = 4,
    time_zone: str = UTC,
    after_day: Callable[[str], None] | None = None,
) -> list[str]:
    """Write one directory per day, skipping completed days; return the newly exported days.

    Days are exported in up to ``waves`` batches, one Spark job each, and marked complete once the
    whole batch is published. Directories from an interrupted batch may be incomplete, so they are
    archived and rewritten. Completed days are never rechecked, so exclude days still receiving rows.

    Args:
        after_day: Called with each day after its files are published. May raise to abort.
    """
    if waves < 1:
        raise ConfigurationError("An export needs at least one wave")
    output_dir = HadoopPath.at(df.sparkSession, output)
    output_dir.make_folder()
    day_expr = f"coalesce(string(date({quoted(time_column)})), '{UNKNOWN_PERIOD}')"
    completed_days = get_completed_days(output_dir)
    pending_df = df.filter(_exclude_days_predicate(time_column, completed_days))
    row_counts = dict(pending_df.groupBy(expr(day_expr)).count().collect())
    pending_days = sorted(row_counts.keys() - completed_days)
    batch_size = max(1, math.ceil(len(row_counts.keys() | completed_days) / waves))
    for start in range(0, len(pending_days), batch_size):
        batch = {
            day: row_counts[day] for day in pending_days[start : start + batch_size]
        }
        batch_df = df.filter(_include_days_predicate(time_column, list(batch)))
        with output_dir.temporary_child() as staging_dir:
            write_parts_by_period(
                batch_df, day_expr, batch, staging_dir, MAX_CHUNK_ROWS, time_zone
            )
            for day, day_dir in list_period_folders(staging_dir).items():
                _publish_output(day_dir, output_dir / day)
                if after_day:
                    after_day(day)
        (output_dir / _COMPLETED_DAYS_DIR / f"{uuid.uuid4().hex}.json").write_text(
            json.dumps(list(batch))
        )
        log.info(
            "Exported %d rows of %d days to %s",
            sum(batch.values()),
            len(batch),
            output_dir,
        )
    return pending_days


def get_completed_days(output: HadoopPath) -> set[str]:
    """Return the days that ``export_by_day`` has marked complete in this directory."""
    marker_dir = output / _COMPLETED_DAYS_DIR
    marker_files = (name for name in marker_dir.listing() if not is_hidden(name))
    return {
        day
        for name in marker_files
        for day in json.loads((marker_dir / name).read_text())
    }


def _include_days_predicate(time_column: str, periods: Sequence[str]) -> str:
    predicate = build_date_predicate(
        time_column, [date.fromisoformat(p) for p in periods if p != UNKNOWN_PERIOD]
    )
    return (
        f"{predicate} OR {quoted(time_column)} IS NULL"
        if UNKNOWN_PERIOD in periods
        else predicate
    )


def _exclude_days_predicate(time_column: str, periods: set[str]) -> str:
    """Build a predicate that excludes the given days, using ranges to allow scan pruning."""
    days = {date.fromisoformat(p) for p in periods - {UNKNOWN_PERIOD}}
    one_day = timedelta(days=1)
    starts = sorted(day for day in days if day - one_day not in days)
    ends = sorted(day + one_day for day in days if day + one_day not in days)
    time_expr = quoted(time_column)
    exclusions = (
        f"{time_expr} < {literal(start)} OR {time_expr} >= {literal(end)}"
        for start, end in zip(starts, ends)
    )
    return f"{all_of(exclusions)} OR {time_expr} IS NULL"


def _check_output_available(output: HadoopPath, overwrite: bool) -> None:
    if not overwrite and output.exists():
        raise OutputExists(f"{output} already exists")


def _publish_output(staging_dir: HadoopPath, output: HadoopPath) -> None:
    _archive_existing_output(output)
    staging_dir.move_to(output)


def _archive_existing_output(output: HadoopPath) -> None:
    """Move an existing output to a hidden directory, leaving its cleanup to the owner."""
    if output.exists():
        output.move_to(output.parent / f"_replaced-{uuid.uuid4().hex}" / output.name)
