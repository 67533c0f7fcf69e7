"""Copy table structure, data and query results between endpoints.

A copy is a scan followed by a write, and shuffles only to partition by day. Every write is atomic.
"""

import logging
from contextlib import suppress
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from rowferry.errors import EmptyResult
from rowferry.functions.sql_text import quoted
from rowferry.operators.extract import limit_rows
from rowferry.runtime.joins import join_aggregate
from rowferry.sources.endpoint import Endpoint
from rowferry.sources.rules import NO_RULES, TableRules
from rowferry.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CopyReport:
    """Row counts for a copy. ``skipped_rows`` counts existing target rows that prevented it."""

    table: str
    copied_rows: int
    skipped_rows: int = 0


def append_rows(df: DataFrame, table: Table) -> CopyReport:
    """Append rows, matching columns by name. Missing columns use the table's defaults."""
    return _log_report(CopyReport(table.name, table.append(df)))


def copy_structure(source: Table, target: Endpoint, name: str) -> Table:
    """Create an empty table with the source's columns, keys, indexes and defaults.

    Auto-increment IDs restart, because they are derived from the table's existing rows.
    """
    rules = target.fitted(_copy_table_rules(source, name), source.read())
    new_table = target.create(name, source.schema, rules)
    log.info("Created %s with the structure of %s", new_table.name, source.name)
    return new_table


def copy_data(source: Table, target: Table, limit: object = None) -> CopyReport:
    """Copy rows into an empty table. A non-empty target is skipped without raising an error.

    With ``limit``, the rows with the lowest primary keys are copied so the result is deterministic.
    """
    if existing_count := target.count():
        return _log_report(
            CopyReport(target.name, copied_rows=0, skipped_rows=existing_count)
        )
    return append_rows(target.arranged(_read_first_rows(source, limit)), target)


def copy_table(
    source: Table, target: Endpoint, name: str, limit: object = None
) -> CopyReport:
    """Copy structure and data to a new table. A failed copy leaves no table behind."""
    return create_from_rows(
        _read_first_rows(source, limit), target, name, _copy_table_rules(source, name)
    )


def create_from_rows(
    df: DataFrame, target: Endpoint, name: str, rules: TableRules = NO_RULES
) -> CopyReport:
    """Create a table with the schema and rows of ``df``, even if it is empty."""
    with target.building(name, df.schema, target.fitted(rules, df)) as table:
        copied_count = table.append(table.arranged(df))
    return _log_report(CopyReport(name, copied_count))


def query_to_table(
    source: Endpoint,
    query: str,
    target: Endpoint,
    name: str,
    split_column: str | None = None,
) -> CopyReport:
    """Save the result of a user-supplied SELECT; see ``Endpoint.query`` and ``save_result``."""
    return save_result(source.query(query, split_column), target, name)


def save_result(result_df: DataFrame, target: Endpoint, name: str) -> CopyReport:
    """Append a result by column name. A missing table is created unless the result is empty."""
    if target.find(name):
        return append_rows(result_df, target.table(name))
    # Write first and discard the table if it is empty, to avoid running the query twice.
    with suppress(EmptyResult), target.building(name, result_df.schema) as table:
        copied_count = table.append(result_df)
        if not copied_count:
            raise EmptyResult
    return _log_report(CopyReport(name, copied_count))


def copy_related_rows(
    parent_df: DataFrame,
    child_df: DataFrame,
    target: Endpoint,
    *,
    parent_name: str,
    child_name: str,
    parent_key: str,
    child_key: str,
) -> tuple[CopyReport, CopyReport]:
    """Copy the given parent rows and the child rows that reference them into two new tables.

    Child rows are semi-joined to the written parent table, which preserves referential integrity
    even if the source changes between the two copies.
    """
    with target.building(child_name, child_df.schema) as child_table:
        parent_report = create_from_rows(parent_df, target, parent_name)
        keys_df = target.read(parent_name).select(parent_key).dropna().distinct()
        matched_df = join_aggregate(
            child_df, keys_df, {parent_key: quoted(child_key)}, "left_semi"
        )
        copied_count = child_table.append(matched_df)
    return parent_report, _log_report(CopyReport(child_name, copied_count))


def _copy_table_rules(source: Table, name: str) -> TableRules:
    """Return the source's rules with self-referencing foreign keys pointing to the new table."""
    keys = source.rules.foreign_keys
    remapped_keys = (
        replace(key, parent=name) if key.parent == source.name else key for key in keys
    )
    return replace(source.rules, foreign_keys=tuple(remapped_keys))


def _read_first_rows(source: Table, limit: object) -> DataFrame:
    return limit_rows(
        source.read(), limit, [quoted(name) for name in source.rules.primary_key]
    )


def _log_report(report: CopyReport) -> CopyReport:
    log.info("%s", report)
    return report
