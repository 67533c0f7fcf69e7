"""Validation and restore plans for the warehouse's archived CSV backups.

``backup_files`` holds small account backups, one file per row. ``backup_lines`` holds large inbound
line backups, one CSV line per row. ``full_backup`` is one very large backup, stored in blocks.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowferry.operators import decoding, recovery, restore
from rowferry.operators.copying import create_from_rows
from rowferry.operators.verification import verify_backup
from rowferry.plans.rehearsal import Sandbox, stopping_at
from rowferry.plans.warehouse import LINE_KEY, read_table, read_tables, warehouse
from rowferry.runtime.scratch import ScratchDir
from rowferry.sources.archive import assemble_file, unpack_archive
from rowferry.sources.csv_records import (
    parse_archive_files,
    parse_file_contents,
    parse_lines,
)
from rowferry.streaming.restore import restore_line_stream


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each account backup's header against the accounts table schema."""
    backup_files, accounts = read_tables(
        spark, folder, "backup_files", "app_users"
    ).values()
    return decoding.validate_headers(
        parse_file_contents(backup_files, trim=True), accounts.schema
    )


def csv_parse_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse ``backup_lines`` into fields, taking column names from each file's header."""
    return decoding.parse_record_fields(_read_line_records(spark, folder))


def csv_drop_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the backup lines whose field count matches their header."""
    lines = decoding.add_field_counts(_read_line_records(spark, folder))
    return lines.filter("found_fields = expected_fields").select(
        "file_id", "line_no", "line_text"
    )


def csv_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write backup lines with the wrong field count to a rejects table and return its rows."""
    target = Sandbox(spark, folder).target
    lines = decoding.add_field_counts(_read_line_records(spark, folder))
    report = create_from_rows(
        lines.filter("found_fields <> expected_fields"), target, "rejects"
    )
    return target.read(report.table)


def coerce_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the backup lines to the ``inbound_lines`` schema and return the valid rows."""
    return decoding.filter_accepted_records(_decode_backup_lines(spark, folder)).select(
        "file_id", "line_no", "row.*"
    )


def restore_type_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each field in ``backup_lines`` that cannot be cast to its target column type."""
    return decoding.find_type_errors(_decode_backup_lines(spark, folder))


def csv_restore_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines a restore would refuse, reject and load for each file in ``backup_lines``."""
    return decoding.summarize_files(_decode_backup_lines(spark, folder)).select(
        "file_id",
        "data_lines",
        "refused_lines",
        "malformed_lines",
        "bad_value_lines",
        "restored_rows",
    )


def backup_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each account has a restorable backup and whether it postdates the last login."""
    backup_files, accounts = read_tables(
        spark, folder, "backup_files", "app_users"
    ).values()
    return recovery.backup_coverage(
        backup_files, accounts, "id", changed_at="last_login"
    )


def csv_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Unpack the account backups to files and restore the accounts table line by line."""
    sandbox = Sandbox(spark, folder)
    accounts = sandbox.empty_like("app_users")
    backup_dir = sandbox.folder / "backups"
    unpack_archive(sandbox.source.read("backup_files"), backup_dir)
    restore.restore_csv(
        backup_dir,
        sandbox.target,
        accounts.name,
        multiline=False,
        trim=True,
        rejects="rejects",
    )
    return accounts.read()


def csv_restore_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Restore each account backup atomically and return its outcome and restored row count."""
    sandbox = Sandbox(spark, folder)
    records = parse_archive_files(sandbox.source.read("backup_files"))
    return restore.restore_files_atomically(records, sandbox.empty_like("app_users"))


def csv_restore_multiline(spark: SparkSession, folder: str) -> DataFrame:
    """Restore ``backup_lines`` with multiline parsing and return each row with its starting line."""
    sandbox = Sandbox(spark, folder)
    table = sandbox.empty_like("inbound_lines")
    lines = sandbox.source.read("backup_lines")
    with ScratchDir.temporary(spark) as scratch:
        records = parse_lines(lines, multiline=True, scratch=scratch)
        return restore.restore_with_lineage(records, table, sandbox.rejects())


def csv_restore_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``backup_lines`` into the inbound replica across a restart and return the replica."""
    sandbox = Sandbox(spark, folder)
    replica = sandbox.replica_of("inbound_lines")
    rejects = sandbox.rejects()
    streams = sandbox.arrivals("backup_lines")
    checkpoint = sandbox.folder / "checkpoint"
    restore_line_stream(next(streams), replica, rejects, checkpoint)
    restore_line_stream(next(streams), replica, rejects, checkpoint, final=True)
    return replica.read()


def csv_restore_large_file(
    spark: SparkSession, folder: str, num_batches: int = 3
) -> DataFrame:
    """Restore the full backup from one file across a restart and return its rows and rejects."""
    sandbox = Sandbox(spark, folder)
    table = sandbox.empty_like("inbound_lines")
    rejects = sandbox.rejects()
    backup_file = sandbox.folder / "full.csv"
    file_size = assemble_file(sandbox.source.read("full_backup"), backup_file)
    restore_args = (backup_file, table, rejects, sandbox.folder / "checkpoint")
    batch_bytes = min(file_size // num_batches + 1, restore.BATCH_BYTES)
    with stopping_at(step=1) as crash_hook:
        restore.restore_in_batches(
            *restore_args, batch_bytes=batch_bytes, after_commit=crash_hook
        )
    restore.restore_in_batches(*restore_args)
    rejected_df = rejects.read().filter("reason IN ('malformed', 'bad_value')")
    return table.read().unionByName(
        rejected_df.select("reason", "line_no", "found_fields"),
        allowMissingColumns=True,
    )


def backup_verify(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the full backup to the inbound lines and return mismatched keys and bad records."""
    source = warehouse(spark, folder)
    with ScratchDir.temporary(spark) as scratch:
        assemble_file(source.read("full_backup"), scratch.folder / "full.csv")
        return verify_backup(
            scratch.folder / "full.csv", source.table("inbound_lines")
        ).findings


def restore_missing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the inbound replica from backups and return the inserted rows with their lineage."""
    sandbox = Sandbox(spark, folder)
    replica = sandbox.replica_of("inbound_lines")
    report = recovery.insert_missing_rows(
        _read_line_records(spark, folder), replica, LINE_KEY, sandbox.rejects()
    )
    return report.inserted


def restore_point_in_time(
    spark: SparkSession, folder: str, as_of: datetime = datetime(2025, 11, 1)
) -> DataFrame:
    """Rebuild the accounts table from the backups written up to ``as_of``."""
    sandbox = Sandbox(spark, folder)
    accounts = sandbox.empty_like("app_users")
    recovery.rebuild_as_of(
        sandbox.source.read("backup_files"), as_of, accounts, ["id"], sandbox.rejects()
    )
    return accounts.read()


def _read_line_records(spark: SparkSession, folder: str) -> DataFrame:
    return parse_lines(read_table(spark, folder, "backup_lines"))


def _decode_backup_lines(spark: SparkSession, folder: str) -> DataFrame:
    backup_lines, inbound_lines = read_tables(
        spark, folder, "backup_lines", "inbound_lines"
    ).values()
    return decoding.decode_records(parse_lines(backup_lines), inbound_lines.schema)
