"""Restore CSV backups into an existing table, using its schema for the column types."""

import json
import logging
import time
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from rowferry.errors import BackupMismatch, BackupNotFound, ConfigurationError
from rowferry.functions.coercion import DEFAULT_DATE_OPTIONS, DateReading
from rowferry.functions.csv_text import count_header_columns
from rowferry.functions.dates import TEMPORAL_TYPES
from rowferry.functions.rows import hash_columns
from rowferry.functions.sql_text import quoted
from rowferry.operators.decoding import (
    filter_accepted_records,
    decode_records,
    summarize_files,
)
from rowferry.runtime.files import Location, HadoopPath
from rowferry.runtime.frames import RowCountObserver, exprs
from rowferry.runtime.joins import join_lookup
from rowferry.runtime.numbering import add_row_numbers
from rowferry.runtime.scratch import ScratchDir
from rowferry.sources.csv_reader import MAX_WHOLE_FILE_BYTES, CsvFiles, read_records
from rowferry.sources.csv_records import SKIPPED_FILE
from rowferry.sources.endpoint import Endpoint
from rowferry.sources.table import Table

log = logging.getLogger(__name__)

BATCH_BYTES = 16 * 2**30

# One row per rejected record, with its starting line number. File-level rejects have a null
# line_no. The text of an oversized record is split across additional rows with the reason
# "continued" and the chunk number in detail.
REJECTS_SCHEMA = StructType(
    [
        StructField("file_id", StringType()),
        StructField("line_no", LongType()),
        StructField("reason", StringType()),
        StructField("detail", StringType()),
        StructField("text", StringType()),
        StructField("found_fields", IntegerType()),
        StructField("expected_fields", IntegerType()),
    ]
)
LINE_REJECT_REASONS = ("refused", "malformed", "bad_value")


@dataclass(frozen=True)
class RestoreReport:
    """Result of a restore.

    ``rejected`` counts records by ``LINE_REJECT_REASONS`` and files under ``skipped_file``. With a
    rejects table, it also counts files under ``refused_file`` and ``no_valid_row``.
    """

    table: str
    inserted_rows: int
    rejected: Mapping[str, int]
    date_columns: tuple[str, ...]
    seconds: float

    @property
    def rows_per_second(self) -> int:
        return round(self.inserted_rows / self.seconds)


def restore_csv(
    location: Location,
    target: Endpoint,
    name: str,
    *,
    multiline: bool = True,
    trim: bool = False,
    dates: DateReading = DEFAULT_DATE_OPTIONS,
    rejects: str | None = None,
) -> RestoreReport:
    """Append a CSV file, or a directory of CSV files, to the table ``name``.

    Args:
        multiline: Allow quoted values to span lines, as in exported files. Disable for hand-edited
            files so that an unbalanced quote cannot consume the following lines.
        trim: Ignore whitespace and byte order marks at the start and end of each file.
        rejects: Name of a table in ``target`` in which to quarantine rejected records and files.
    """
    started = time.monotonic()
    table = target.table(name)
    with ScratchDir.temporary(target.spark) as scratch:
        records = read_records(
            target.spark,
            [location],
            multiline=multiline,
            trim=trim,
            with_unread_files=True,
            scratch=scratch,
        )
        rejects_table = (
            target.table_or_create(rejects, REJECTS_SCHEMA) if rejects else None
        )
        return restore_records(
            records, table, dates=dates, rejects=rejects_table, started=started
        )


def restore_in_batches(
    location: Location,
    table: Table,
    rejects: Table,
    checkpoint: Location,
    *,
    batch_bytes: int = BATCH_BYTES,
    multiline: bool = True,
    dates: DateReading = DEFAULT_DATE_OPTIONS,
    after_commit: Callable[[int], None] | None = None,
) -> RestoreReport:
    """Append a large CSV file in separately committed batches, each read and parsed in parallel.

    A rerun with the same checkpoint resumes after the last commit without duplicating rows or
    rejects.

    Args:
        checkpoint: Shared directory that stores the restore's state, including ``batch_bytes``.
        after_commit: Callback invoked after each commit with the number of rows this run has
            inserted so far. It may raise to abort the run.
    """
    started = time.monotonic()
    spark = table.endpoint.spark
    file = HadoopPath.at(spark, location)
    restore_id, batch_bytes = _load_or_init_restore_config(
        file, HadoopPath.at(spark, checkpoint), batch_bytes
    )
    inserted_count, reject_counts = 0, Counter()
    with ScratchDir.temporary(spark) as scratch:
        task_bytes = min(batch_bytes, MAX_WHOLE_FILE_BYTES)
        files = CsvFiles(
            spark,
            [file],
            multiline=multiline,
            scratch=scratch,
            whole_file_bytes=task_bytes,
        )
        for batch_inserted, batch_rejected in restore_batches(
            files, batch_bytes, table, rejects, dates, restore_id
        ):
            inserted_count, reject_counts = (
                inserted_count + batch_inserted,
                reject_counts + batch_rejected,
            )
            if after_commit:
                after_commit(inserted_count)
    return _build_and_log_report(table, inserted_count, reject_counts, started)


def restore_batches(
    files: CsvFiles,
    batch_bytes: int,
    table: Table,
    rejects: Table,
    dates: DateReading,
    name: str,
) -> Iterator[tuple[int, Counter]]:
    """Run ``restore_idempotent`` on each byte range not yet committed under ``name``."""
    for offset in range(0, files.last_start() + 1, batch_bytes):
        load_id = f"{name}-{offset:016}"
        if not table.has_taken(load_id):
            records = files.records(offset, offset + batch_bytes)
            yield restore_idempotent(records, table, rejects, dates, load_id)


def restore_idempotent(
    records: DataFrame, table: Table, rejects: Table, dates: DateReading, load: str
) -> tuple[int, Counter]:
    """Write records using ``load`` as the idempotency key.

    Returns:
        The number of rows inserted and the reject counts by reason.
    """
    with decoded_once(records, table, dates) as decoded_df:
        rejected_df = get_rejected_records(decoded_df)
        _write_rejects(rejected_df, rejects, load)
        reject_counts = Counter(dict(rejected_df.groupBy("reason").count().collect()))
        return append_accepted(decoded_df, table, load), reject_counts


def restore_records(
    records: DataFrame,
    table: Table,
    *,
    dates: DateReading = DEFAULT_DATE_OPTIONS,
    rejects: Table | None = None,
    started: float | None = None,
) -> RestoreReport:
    """Append the accepted records in a single commit and report the rejected ones.

    Args:
        started: ``time.monotonic()`` value from which to measure elapsed time. Defaults to now.
    """
    started = started or time.monotonic()
    if rejects is None and table.rules.auto_id is None:
        decoded_df = decode_records(records, table.schema, table.rules, dates)
        conditions = {reason: f"verdict = '{reason}'" for reason in LINE_REJECT_REASONS}
        conditions["skipped_file"] = f"line_no = {SKIPPED_FILE}"
        observer = RowCountObserver(
            decoded_df.select("verdict", "line_no", "row"), **conditions
        )
        inserted_count = append_accepted(observer.rows, table)
        reject_counts = Counter({reason: observer[reason] for reason in conditions})
    else:
        with decoded_once(records, table, dates) as decoded_df:
            reject_counts = quarantine_rejects(decoded_df, table, rejects)
            inserted_count = append_accepted(decoded_df, table)
    return _build_and_log_report(table, inserted_count, reject_counts, started)


def restore_with_lineage(
    records: DataFrame,
    table: Table,
    rejects: Table,
    *,
    dates: DateReading = DEFAULT_DATE_OPTIONS,
) -> DataFrame:
    """Restore records and return each inserted row with its source file and line number."""
    with decoded_once(records, table, dates) as decoded_df:
        reject_counts = quarantine_rejects(decoded_df, table, rejects)
        lineage_df = filter_accepted_records(decoded_df).select(
            "file_id", "line_no", "verdict", "row"
        )
        lineage_df = ScratchDir.lasting(records.sparkSession).pin(lineage_df)
    inserted_count = append_accepted(lineage_df, table)
    log.info(
        "Inserted %d rows into %s and rejected %s",
        inserted_count,
        table.name,
        dict(+reject_counts),
    )
    return lineage_df.select("file_id", "line_no", "row.*")


def restore_files_atomically(
    records: DataFrame, table: Table, *, dates: DateReading = DEFAULT_DATE_OPTIONS
) -> DataFrame:
    """Restore each file atomically and return its ``outcome`` and ``inserted_rows``.

    Malformed lines are skipped, but a single invalid value fails the whole file. Other files are
    not affected.
    """
    with decoded_once(records, table, dates) as decoded_df:
        outcomes_df = ScratchDir.lasting(records.sparkSession).pin(
            summarize_files(decoded_df)
            .selectExpr(
                "*",
                """CASE WHEN data_lines = 0 THEN 'no_data'
                        WHEN well_formed_lines = 0 THEN 'no_valid_row'
                        WHEN refusal IS NOT NULL THEN 'bad_header'
                        WHEN bad_value_lines > 0 THEN 'bad_value'
                        ELSE 'restored' END AS outcome""",
            )
            .selectExpr(
                "file_id",
                "outcome",
                "IF(outcome = 'restored', restored_rows, 0) AS inserted_rows",
            )
        )
        valid_files_df = outcomes_df.filter("outcome = 'restored'").select("file_id")
        inserted_count = append_accepted(
            join_lookup(decoded_df, valid_files_df, ["file_id"], "left_semi"), table
        )
    log.info("Restored %d rows of whole files into %s", inserted_count, table.name)
    return outcomes_df


@contextmanager
def decoded_once(
    records: DataFrame, table: Table, dates: DateReading = DEFAULT_DATE_OPTIONS
) -> Iterator[DataFrame]:
    """Decode records against the table's schema and materialize them for the ``with`` block.

    The raw ``text`` of accepted records is set to null.
    """
    decoded_df = decode_records(records, table.schema, table.rules, dates).selectExpr(
        "* EXCEPT (text)", "IF(verdict = 'accepted', NULL, text) AS text"
    )
    with ScratchDir.temporary(records.sparkSession) as scratch:
        yield scratch.pin(decoded_df)


def append_accepted(
    decoded_df: DataFrame, table: Table, load: str | None = None
) -> int:
    """Append the accepted rows, generating missing ids if the table has an auto-increment id."""
    accepted_df = filter_accepted_records(decoded_df).select("row.*")
    id_column = table.rules.auto_id
    if id_column is None:
        return table.append(accepted_df, load=load)
    quoted_id = quoted(id_column)
    max_id, null_id_count = accepted_df.selectExpr(
        f"max({quoted_id})", f"count_if({quoted_id} IS NULL)"
    ).first()
    with ScratchDir.temporary(accepted_df.sparkSession) as scratch:
        if null_id_count:
            next_id = max(max_id or 0, table.highest(id_column)) + 1
            missing_id_df = accepted_df.filter(f"{quoted_id} IS NULL").drop(id_column)
            numbered_df = add_row_numbers(
                missing_id_df, id_column, first=next_id, scratch=scratch
            )
            accepted_df = accepted_df.filter(f"{quoted_id} IS NOT NULL").unionByName(
                numbered_df
            )
        return table.append(accepted_df, load=load)


def get_rejected_records(decoded_df: DataFrame) -> DataFrame:
    """Return each rejected data record with its reason, in ``REJECTS_SCHEMA``."""
    return decoded_df.filter("verdict NOT IN ('header', 'accepted')").selectExpr(
        "string(file_id) AS file_id",
        "line_no",
        "verdict AS reason",
        f"""CASE verdict
            WHEN 'continued' THEN string(piece)
            WHEN 'refused' THEN refusal
            WHEN 'malformed' THEN concat('expected ', {count_header_columns("header")}, ' fields')
            ELSE array_join(bad_fields.column_name, ',') END AS detail""",
        "text",
        "found_fields",
        f"{count_header_columns('header')} AS expected_fields",
    )


def quarantine_rejects(
    decoded_df: DataFrame, table: Table, rejects: Table | None
) -> Counter:
    """Quarantine rejected records and files with no valid rows, and return counts by reason.

    The load id is derived from the rejects and the target table's name and row count, so retrying
    a restore that failed after this step does not write duplicate rejects.
    """
    rejected_files_df = (
        summarize_files(decoded_df)
        .filter("restored_rows = 0")
        .selectExpr(
            "string(file_id) AS file_id",
            """CASE WHEN is_skipped THEN 'skipped_file' WHEN refusal IS NULL THEN 'no_valid_row'
                    ELSE 'refused_file' END AS reason""",
            "IF(is_skipped, 'hidden_name', IF(is_empty, 'empty', refusal)) AS detail",
        )
    )
    rejected_df = get_rejected_records(decoded_df).unionByName(
        rejected_files_df, allowMissingColumns=True
    )
    checksum_expr = f"bit_xor({hash_columns(REJECTS_SCHEMA)})"
    summary = sorted(
        rejected_df.groupBy("reason").agg(*exprs("count(*)", checksum_expr)).collect()
    )
    if rejects is not None and summary:
        fingerprint = json.dumps([table.name, table.count(), summary])
        load_id = f"rejects-{uuid.uuid5(uuid.NAMESPACE_OID, fingerprint).hex}"
        _write_rejects(
            rejected_df, rejects, load_id if rejects.remembers_loads else None
        )
    return Counter({reason: count for reason, count, _ in summary})


def _write_rejects(rejected_df: DataFrame, rejects: Table, load: str | None) -> None:
    """Append to the rejects table, which may have only a subset of ``REJECTS_SCHEMA``'s columns."""
    target_columns = {name.lower() for name in rejects.schema.names}
    rejects.append(
        rejected_df.select(*target_columns.intersection(rejected_df.columns)), load=load
    )


def _load_or_init_restore_config(
    file: HadoopPath, checkpoint: HadoopPath, batch_bytes: int
) -> tuple[str, int]:
    """Return the restore id and batch size from the checkpoint, saving them on the first run."""
    if batch_bytes < 1:
        raise ConfigurationError("A batch holds at least one byte")
    if not file.exists():
        raise BackupNotFound(f"No backup at {file}")
    config_path = checkpoint / "restore.json"
    fingerprint = [str(file), file.size()]
    if not config_path.exists():
        config_path.write_text(
            json.dumps([f"restore-{uuid.uuid4().hex}", batch_bytes, fingerprint])
        )
    restore_id, batch_bytes, saved_fingerprint = json.loads(config_path.read_text())
    if fingerprint != saved_fingerprint:
        raise BackupMismatch(
            f"{checkpoint} belongs to another backup than {file} is now"
        )
    return restore_id, batch_bytes


def _build_and_log_report(
    table: Table, inserted: int, reject_counts: Counter, started: float
) -> RestoreReport:
    counts = {
        reason: n for reason, n in reject_counts.items() if n and reason != "continued"
    }
    date_columns = tuple(
        c.name for c in table.schema if isinstance(c.dataType, TEMPORAL_TYPES)
    )
    report = RestoreReport(
        table.name, inserted, counts, date_columns, time.monotonic() - started
    )
    log.info("%s at %d rows/s", report, report.rows_per_second)
    return report
