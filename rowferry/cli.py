"""CLI for ``python -m rowferry <command> ...``. Endpoints are set by environment variables."""

import argparse
import logging
import re
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import cached_property
from pathlib import Path
from typing import NoReturn

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from rowferry.errors import (
    BackupMismatch,
    ConfigurationError,
    ConnectionFailed,
    EmptyResult,
    RowferryError,
)
from rowferry.functions.coercion import DateReading
from rowferry.functions.dates import UTC
from rowferry.operators import copying, estimate, export, restore, snapshot, sync
from rowferry.operators.archiving import archive_months
from rowferry.operators.verification import verify_backup
from rowferry.runtime.scratch import scratch_space
from rowferry.runtime.session import create_session_builder
from rowferry.sources.endpoint import Endpoint
from rowferry.sources.settings import SOURCE, TARGET, configured_endpoint, with_env_file
from rowferry.streaming.restore import restore_file_stream

log = logging.getLogger(__name__)

_COMMAND_FAILURES = (RowferryError, PySparkException, Py4JJavaError, OSError)


@dataclass(frozen=True)
class CommandResult:
    """Outcome of a command. ``written_rows`` counts the rows written to a table or to files."""

    exit_code: int
    written_rows: int = 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in its own Spark session and return its exit code."""
    argv = sys.argv[1:] if argv is None else argv
    if not argv:
        _build_parser().print_help()
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rowferry").setLevel(logging.INFO)
    return run_command(argv, with_env_file(Path(".env"))).exit_code


def run_command(
    argv: Sequence[str], environ: Mapping[str, str], spark: SparkSession | None = None
) -> CommandResult:
    """Run a command. A failure is logged, leaves the table unchanged and returns exit code 1."""
    try:
        args = _build_parser().parse_args(argv)
        spark = spark or create_session_builder().getOrCreate()
        with scratch_space(spark):
            return CommandResult(0, args.run(_Commands(spark, environ, args)))
    except _COMMAND_FAILURES as error:
        log.error("%s", error)
        return CommandResult(1)


class _Commands:
    """Command handlers. Each returns the number of rows written; its docstring is its help text."""

    def __init__(
        self, spark: SparkSession, environ: Mapping[str, str], args: argparse.Namespace
    ):
        self._spark = spark
        self._environ = environ
        self._args = args

    def copy_structure(self) -> int:
        """Create an empty target table like a source table."""
        source = self._source.table(self._args.source)
        copying.copy_structure(source, self._target, self._args.table)
        return 0

    def copy_data(self) -> int:
        """Copy rows into an existing, empty target table."""
        source = self._source.table(self._args.source)
        target = self._target.table(self._args.table)
        return copying.copy_data(source, target, self._args.limit).copied_rows

    def copy_table(self) -> int:
        """Copy structure and rows to a new target table."""
        args = self._args
        source = self._source.table(self._args.source)
        return copying.copy_table(
            source, self._target, args.table, args.limit
        ).copied_rows

    def custom_query(self) -> int:
        """Store the result of a SELECT on the source in a target table."""
        args = self._args
        report = copying.query_to_table(
            self._source, args.query, self._target, args.table, args.split_column
        )
        return report.copied_rows

    def sync_table(self) -> int:
        """Insert the source rows that the target's table lacks."""
        args = self._args
        report = sync.sync_table(
            self._source.table(args.table),
            self._target,
            key=args.key,
            null_safe=not args.strict_nulls,
            collation=args.collation,
            rejects=args.rejects,
            commits=args.commits,
        )
        return report.synced_rows

    def backup(self) -> int:
        """Export the result of a SELECT as CSV."""
        args = self._args
        report = export.export_query(
            self._chosen,
            args.query,
            args.folder,
            args.name,
            chunk_rows=args.chunk_rows,
            split_column=args.split_column,
            overwrite=args.overwrite,
            time_zone=args.time_zone,
        )
        return report.rows

    def restore(self) -> int:
        """Append CSV files to an existing table."""
        args = self._args
        report = restore.restore_csv(
            args.path,
            self._target,
            args.table,
            multiline=not args.line_by_line,
            trim=args.trim,
            dates=DateReading(args.time_zone, args.free_form_dates),
            rejects=args.rejects,
        )
        if not report.inserted_rows:
            raise EmptyResult(f"No valid row in {args.path}")
        return report.inserted_rows

    def restore_stream(self) -> int:
        """Append a folder of CSV files batch by batch, going on where the last run stopped."""
        args = self._args
        report = restore_file_stream(
            self._spark,
            args.path,
            self._target.table(args.table),
            self._target.table_or_create(args.rejects, restore.REJECTS_SCHEMA),
            args.checkpoint,
            files_per_batch=args.files_per_batch,
            multiline=not args.line_by_line,
            dates=DateReading(args.time_zone, args.free_form_dates),
        )
        return report.rows

    def restore_large(self) -> int:
        """Append one huge CSV file in several commits, going on where the last run stopped."""
        args = self._args
        report = restore.restore_in_batches(
            args.path,
            self._target.table(args.table),
            self._target.table_or_create(args.rejects, restore.REJECTS_SCHEMA),
            args.checkpoint,
            batch_bytes=args.batch_bytes,
            multiline=not args.line_by_line,
            dates=DateReading(args.time_zone, args.free_form_dates),
        )
        return report.inserted_rows

    def verify(self) -> int:
        """Check that CSV files are a faithful backup of a table."""
        args = self._args
        report = verify_backup(args.path, self._chosen.table(args.table), args.key)
        if not report.is_faithful:
            report.findings.show()
            raise BackupMismatch(
                f"{args.path} is not a faithful backup of {args.table}"
            )
        return 0

    def archive(self) -> int:
        """Move a target table's past months to CSV, each once its files are verified."""
        args = self._args
        table = self._target.table(self._args.table)
        return archive_months(
            table, args.column, args.folder, before=args.before
        ).archived_rows

    def estimate(self) -> int:
        """Predict the size and duration of a backup."""
        estimate.estimate_export(self._chosen.query(self._args.query)).show(
            vertical=True
        )
        return 0

    def snapshot(self) -> int:
        """Add the target's current inbound stock to its stock history."""
        args, target = self._args, self._target
        return snapshot.take_snapshot(
            target.read("inbound_lines"),
            snapshot.MasterData.read_from(target),
            target.table("stock_history"),
            snapshot.StockScope(
                args.organization, args.warehouses, args.pack_owner, args.active_only
            ),
            args.run_time
            or datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0),
            replace_day=args.replace_day,
        )

    def check(self) -> int:
        """Test that both endpoints can be reached."""
        connection_errors = []
        for role in (SOURCE, TARGET):
            try:
                endpoint = configured_endpoint(self._spark, role, self._environ)
                log.info(
                    "%s: %d tables in %s", role, len(endpoint.table_names()), endpoint
                )
            except _COMMAND_FAILURES as error:
                connection_errors.append(f"{role}: {error}")
        if connection_errors:
            raise ConnectionFailed("; ".join(connection_errors))
        return 0

    @cached_property
    def _source(self) -> Endpoint:
        return configured_endpoint(self._spark, SOURCE, self._environ)

    @cached_property
    def _target(self) -> Endpoint:
        return configured_endpoint(self._spark, TARGET, self._environ)

    @property
    def _chosen(self) -> Endpoint:
        return self._source if self._args.endpoint == "source" else self._target


class _Parser(argparse.ArgumentParser):
    """Argument parser that raises ``ConfigurationError`` on invalid input instead of exiting."""

    def error(self, message: str) -> NoReturn:
        raise ConfigurationError(f"{message}\n{self.format_usage()}")


def _limit(text: str) -> int | None:
    """Parse the leading integer as a row limit. Other text, such as ``all``, means no limit."""
    match = re.match(r"\s*\+?[0-9]+", text)
    return int(match[0]) if match else None


def _build_parser() -> argparse.ArgumentParser:
    parser = _Parser(
        prog="rowferry", epilog=f"{SOURCE} and {TARGET} name the endpoints."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        handler: Callable[[_Commands], int], *positionals: str
    ) -> argparse.ArgumentParser:
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add(_Commands.copy_structure, "source", "table")
    for handler in (_Commands.copy_data, _Commands.copy_table):
        add(handler, "source", "table").add_argument("limit", nargs="?", type=_limit)
    _add_split_option(add(_Commands.custom_query, "query", "table"))
    _add_sync_options(add(_Commands.sync_table, "table"))
    _add_backup_options(add(_Commands.backup, "query"))
    restore_cmd = _add_restore_options(
        add(_Commands.restore, "path", "table"), resumable=False
    )
    restore_cmd.add_argument(
        "--trim", action="store_true", help="ignore white space around a file"
    )
    stream_cmd = _add_restore_options(
        add(_Commands.restore_stream, "path", "table"), resumable=True
    )
    stream_cmd.add_argument("--files-per-batch", type=int, default=1000)
    large_cmd = _add_restore_options(
        add(_Commands.restore_large, "path", "table"), resumable=True
    )
    large_cmd.add_argument("--batch-bytes", type=int, default=restore.BATCH_BYTES)
    verify_cmd = add(_Commands.verify, "path", "table")
    verify_cmd.add_argument(
        "--key", nargs="*", help="columns to report by instead of the primary key"
    )
    _add_endpoint_option(verify_cmd)
    add(_Commands.archive, "table", "column", "folder").add_argument(
        "--before",
        required=True,
        type=date.fromisoformat,
        help="a day of the first month to keep",
    )
    _add_endpoint_option(add(_Commands.estimate, "query"))
    _add_snapshot_options(add(_Commands.snapshot))
    add(_Commands.check)
    return parser


def _add_endpoint_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--endpoint", choices=("source", "target"), default="source")


def _add_split_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--split-column", help="a number or time to read a database in ranges"
    )


def _add_sync_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--key", nargs="*", help="columns to compare instead of the primary key"
    )
    parser.add_argument(
        "--strict-nulls", action="store_true", help="a null matches nothing"
    )
    parser.add_argument(
        "--collation",
        help=f"for text, such as {sync.CASE_ACCENT_INSENSITIVE_COLLATION}",
    )
    parser.add_argument("--rejects", help="table for rows with a null in their key")
    parser.add_argument(
        "--commits", type=int, default=1, help="commit in this many parts"
    )


def _add_backup_options(parser: argparse.ArgumentParser) -> None:
    _add_endpoint_option(parser)
    _add_split_option(parser)
    parser.add_argument("--folder", default=".", help="where to put the backup")
    parser.add_argument("--name", help="by default backup_<UTC time>.csv")
    parser.add_argument(
        "--chunk-rows",
        type=int,
        nargs="?",
        const=export.DEFAULT_CHUNK_ROWS,
        help="rows per file",
    )
    parser.add_argument("--overwrite", action="store_true")
    parser.add_argument("--time-zone", default=UTC)


def _add_restore_options(
    parser: argparse.ArgumentParser, resumable: bool
) -> argparse.ArgumentParser:
    parser.add_argument(
        "--line-by-line", action="store_true", help="no value spans lines"
    )
    parser.add_argument(
        "--free-form-dates", action="store_true", help="rescue unusual date text"
    )
    parser.add_argument("--time-zone", default=UTC)
    parser.add_argument(
        "--rejects", required=resumable, help="table for what is not restored"
    )
    if resumable:
        parser.add_argument(
            "--checkpoint", required=True, help="shared folder for the progress"
        )
    return parser


def _add_snapshot_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--organization")
    parser.add_argument("--warehouses", nargs="+")
    parser.add_argument(
        "--pack-owner", help="by default each customer uses its own packs"
    )
    parser.add_argument("--active-only", action="store_true")
    parser.add_argument(
        "--run-time", type=datetime.fromisoformat, help="by default now, in UTC"
    )
    parser.add_argument(
        "--replace-day", action="store_true", help="replace the day's earlier run"
    )
