"""Insert-only sync of source rows that are missing from a target. It never updates or deletes.

Uses an anti join against the target's distinct keys, or its distinct rows if there is no key.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from rowferry.errors import ConfigurationError
from rowferry.functions.rows import to_comparison_key, hash_columns
from rowferry.functions.sql_text import any_null, quoted
from rowferry.operators.copying import create_from_rows
from rowferry.runtime.balance import KEY_ROW_COUNT_COLUMN
from rowferry.runtime.frames import exprs, map_concurrently
from rowferry.runtime.joins import (
    join_lookup,
    join_aggregate,
    prefilter_by_id_ranges,
    will_be_broadcast,
)
from rowferry.runtime.scratch import ScratchDir
from rowferry.sources.endpoint import Endpoint
from rowferry.sources.jdbc import ROWS_PER_INSERT
from rowferry.sources.table import Table, group_by_dependency_level

log = logging.getLogger(__name__)

CASE_ACCENT_INSENSITIVE_COLLATION = "UNICODE_CI_AI"


@dataclass(frozen=True)
class SyncReport:
    """Sync result. ``strategy`` is ``key`` or ``row``; rejected rows have a null key column."""

    table: str
    strategy: str
    created: bool
    synced_rows: int
    rejected_rows: int = 0

    @property
    def batches(self) -> int:
        """The number of 1,000-row database insert batches needed for the synced rows."""
        return math.ceil(self.synced_rows / ROWS_PER_INSERT)


def missing_rows(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str] = (),
    *,
    null_safe: bool = True,
    collation: str | None = None,
) -> DataFrame:
    """Return the source rows with no match in the target, preserving duplicates.

    Args:
        key: Columns to compare, or all columns if empty. Rows with a null key column cannot be
            identified and are never reported as missing.
        null_safe: Whether whole-row comparisons use null-safe equality. With standard SQL equality,
            a row containing a null is reported as missing on every run.
        collation: Spark collation for strings, such as ``CASE_ACCENT_INSENSITIVE_COLLATION``.
    """
    key_schema = source.selectExpr(*map(quoted, key)).schema if key else source.schema
    not_null_filter = f"NOT {any_null(key_schema.names)}"
    if key:
        source = source.filter(not_null_filter)
    if key or not null_safe:
        target = target.filter(not_null_filter)
    join_keys = {
        f"value_{i}": to_comparison_key(quoted(column.name), column.dataType, collation)
        for i, column in enumerate(key_schema)
    }
    # Deduplicate using binary comparison, which is much cheaper than comparing under a collation.
    uncollated_exprs = (
        f"{to_comparison_key(quoted(c.name), c.dataType)} AS {n}"
        for n, c in zip(join_keys, key_schema)
    )
    target_keys = target.selectExpr(*uncollated_exprs).distinct()
    collated_exprs = (
        f"{to_comparison_key(c.name, c.dataType, collation)} AS {c.name}"
        for c in target_keys.schema
    )
    return join_aggregate(
        source, target_keys.selectExpr(*collated_exprs), join_keys, "left_anti"
    )


def sync_table(
    source: Table,
    target: Endpoint,
    *,
    key: Sequence[str] | None = None,
    null_safe: bool = True,
    collation: str | None = None,
    rejects: str | None = None,
    commits: int = 1,
    after_commit: Callable[[int], None] | None = None,
) -> SyncReport:
    """Insert missing rows into the target table of the same name, creating it if needed.

    A newly created table receives every source row, including rows with a null key column, even
    if the sync is interrupted and rerun.

    Args:
        key: Columns to compare. Defaults to the source's primary key, or whole rows if it has none.
        rejects: Name of a target table in which to quarantine source rows with a null key column.
        commits: Number of batches to commit separately. An interrupted sync keeps its committed
            batches, and the next run inserts only the remaining rows.
        after_commit: Callback that receives the cumulative synced row count after each commit.
            It may raise to abort the sync.
    """
    if commits < 1:
        raise ConfigurationError("A sync needs at least one commit")
    key_names = source.rules.primary_key if key is None else key
    key = [column.name for column in source.columns_named(key_names)]
    strategy = "key" if key else "row"
    existing_name = target.find(source.name)
    source_df = source.read()
    table_name = existing_name or source.name
    is_new_table = existing_name is None
    synced_count = 0
    null_key_count = None
    with ScratchDir.temporary(target.spark) as scratch:
        if is_new_table:
            missing_df = source_df
        elif key and not collation:
            missing_df, null_key_count = _find_missing_rows_keys_first(
                source_df, target.read(table_name), key, scratch
            )
        else:
            missing_df = missing_rows(
                source_df,
                target.read(table_name),
                key,
                null_safe=null_safe,
                collation=collation,
            )
        for batch_number, batch_df in enumerate(
            _split_into_batches(missing_df, key, collation, commits, scratch), 1
        ):
            if is_new_table and batch_number == 1:
                rules = target.fitted(source.rules, source_df)
                synced_count += create_from_rows(
                    batch_df, target, table_name, rules
                ).copied_rows
            else:
                synced_count += target.table(table_name).append(batch_df)
            log.info(
                "Commit %d of %d: %d rows synced to %s",
                batch_number,
                commits,
                synced_count,
                table_name,
            )
            if after_commit:
                after_commit(synced_count)

    rejected_count = 0
    nullable_key = [column for column in key if column not in source.rules.not_null]
    if nullable_key and not is_new_table:
        null_key_df = source_df.filter(any_null(nullable_key))
        rejected_count = (
            null_key_df.count() if null_key_count is None else null_key_count
        )
        if rejects is not None:
            _quarantine_null_key_rows(
                null_key_df if rejected_count else null_key_df.limit(0), target, rejects
            )
    return _log_report(
        SyncReport(table_name, strategy, is_new_table, synced_count, rejected_count)
    )


def sync_tables(
    source: Endpoint, target: Endpoint, names: Sequence[str] | None = None
) -> list[SyncReport]:
    """Sync the named tables (default: all) concurrently, parents first. Each commits separately."""
    spark = source.spark
    tables = map_concurrently(
        spark, source.table, source.table_names() if names is None else names
    )
    reports = {}
    for level_tables in group_by_dependency_level(tables):
        level_reports = map_concurrently(
            spark, lambda table: sync_table(table, target), level_tables
        )
        reports.update(
            zip((table.name for table in level_tables), level_reports, strict=True)
        )
    return [reports[table.name] for table in tables]


def preview_sync(
    source: DataFrame, target: DataFrame, key: Sequence[str] = ()
) -> DataFrame:
    """Return a one-row dry-run summary of a sync, reading each table once and writing nothing."""
    key_schema = source.selectExpr(*map(quoted, key)).schema if key else source.schema
    aliases = [f"value_{i}" for i in range(len(key_schema))]
    key_exprs = [
        f"{to_comparison_key(quoted(c.name), c.dataType)} AS {n}"
        for n, c in zip(aliases, key_schema)
    ]
    source_keys = source.selectExpr(*key_exprs, "true AS is_source")
    is_missing = f"in_target = 0 AND NOT {any_null(aliases if key else [])}"
    return (
        source_keys.union(target.selectExpr(*key_exprs, "false"))
        .groupBy(*aliases)
        .agg(
            *exprs(
                "count_if(is_source) AS in_source",
                "count_if(NOT is_source) AS in_target",
            )
        )
        .selectExpr(
            "coalesce(sum(in_source), 0) AS source_rows",
            "coalesce(sum(in_target), 0) AS target_rows",
            f"coalesce(sum(in_source) FILTER (WHERE {is_missing}), 0) AS missing_rows",
        )
        .selectExpr(
            "*",
            f"(missing_rows + {ROWS_PER_INSERT - 1}) DIV {ROWS_PER_INSERT} AS batches",
            "missing_rows = 0 AS up_to_date",
        )
    )


def _find_missing_rows_keys_first(
    source: DataFrame, target: DataFrame, key: list[str], scratch: ScratchDir
) -> tuple[DataFrame, int | None]:
    """Compute ``missing_rows`` for a large target with minimal shuffling of already synced rows.

    Anti joins the keys alone, then fetches full rows only from id ranges around the missing keys.
    The same pass also detects hot keys and counts the rows with a null key column. Returns the
    missing rows and that count, which is None if the target's keys are small enough to broadcast.
    """
    key_columns = list(map(quoted, key))
    not_null_filter = f"NOT {any_null(key)}"
    target_keys = target.selectExpr(*key_columns).filter(not_null_filter).distinct()
    if will_be_broadcast(target_keys):
        return missing_rows(source, target, key), None
    source_keys = source.groupBy(*exprs(*key_columns)).agg(
        *exprs(f"count(*) AS {KEY_ROW_COUNT_COLUMN}")
    )
    unmatched_keys = scratch.pin(source_keys.join(target_keys, key, "left_anti"))
    (null_key_count,) = (
        unmatched_keys.filter(any_null(key))
        .selectExpr(f"sum({KEY_ROW_COUNT_COLUMN})")
        .first()
    )
    missing_keys = unmatched_keys.filter(not_null_filter)
    candidates_df = prefilter_by_id_ranges(source, missing_keys, key[0])
    return (
        join_lookup(
            candidates_df, missing_keys, key, "left_semi", keyed_like=missing_keys
        ),
        null_key_count or 0,
    )


def _split_into_batches(
    missing_df: DataFrame,
    key: Sequence[str],
    collation: str | None,
    num_batches: int,
    scratch: ScratchDir,
) -> list[DataFrame]:
    """Hash-partition the missing rows into batches, evaluating the join only once.

    Rows with equal keys stay in the same batch; otherwise a restart would treat the uncommitted
    ones as already synced. Collated strings are excluded because equal values can hash differently.
    Rows with a null key column go in the first batch, since no later sync would insert them.
    """
    if num_batches == 1:
        return [missing_df]
    key_fields = (missing_df.schema[name] for name in key or missing_df.columns)
    hash_fields = [
        c for c in key_fields if not (collation and isinstance(c.dataType, StringType))
    ]
    batch_id_expr = (
        f"IF({any_null(key)}, 0, pmod({hash_columns(hash_fields)}, {num_batches}))"
    )
    batched_df = missing_df.selectExpr("*", f"{batch_id_expr} AS _part")
    materialized_df = scratch.pin(batched_df, partition_by="_part")
    return [
        materialized_df.filter(f"_part = {batch_id}").drop("_part")
        for batch_id in range(num_batches)
    ]


def _quarantine_null_key_rows(
    null_key_df: DataFrame, target: Endpoint, rejects: str
) -> None:
    """Write null-key rows to the rejects table, skipping those written by an earlier run."""
    if target.find(rejects) is None:
        target.create(rejects, null_key_df.schema).append(null_key_df)
    else:
        table = target.table(rejects)
        table.append(missing_rows(null_key_df, table.read()))


def _log_report(report: SyncReport) -> SyncReport:
    log.info("%s in %d batches", report, report.batches)
    return report
