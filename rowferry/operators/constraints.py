"""Copy related tables, enforcing their foreign keys and computed defaults on the target."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowferry.functions.sql_text import quoted
from rowferry.operators.copying import copy_structure
from rowferry.operators.sync import missing_rows
from rowferry.runtime.frames import RowCountObserver
from rowferry.runtime.scratch import ScratchDir
from rowferry.sources.endpoint import Endpoint
from rowferry.sources.table import RULE_VIOLATION, Table, group_by_dependency_level

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load. Orphans are rows quarantined because a parent row is missing."""

    table: str
    copied_rows: int
    orphan_rows: int


def copy_structures(
    source: Endpoint, target: Endpoint, names: Sequence[str]
) -> list[Table]:
    """Create empty copies of related tables with all their rules, in dependency order."""
    levels = group_by_dependency_level([source.table(name) for name in names])
    return [
        copy_structure(table, target, table.name) for level in levels for table in level
    ]


def load_with_constraints(
    df: DataFrame,
    table: Table,
    quarantine_name: str,
    *,
    default_if_null: Sequence[str] = (),
) -> LoadReport:
    """Append valid rows in a single commit and quarantine those that would fail the load.

    Args:
        quarantine_name: Table on the same endpoint that receives orphan rows unmodified, plus a
            ``broken_rule`` column. It is created if missing, and reruns do not add duplicates.
        default_if_null: Columns whose nulls are replaced with the column default.
    """
    defaults = {
        field.name: expr(f"coalesce({quoted(field.name)}, {table.default_of(field)})")
        for field in table.columns_named(default_if_null)
    }
    with ScratchDir.temporary(df.sparkSession) as scratch:
        observer = RowCountObserver(
            table.with_broken_rule(df), orphans=f"{RULE_VIOLATION} IS NOT NULL"
        )
        checked_df = scratch.pin(observer.rows)
        quarantine = table.endpoint.table_or_create(quarantine_name, checked_df.schema)
        quarantine.append(
            missing_rows(
                checked_df.filter(f"{RULE_VIOLATION} IS NOT NULL"), quarantine.read()
            )
        )
        valid_df = checked_df.filter(f"{RULE_VIOLATION} IS NULL").drop(RULE_VIOLATION)
        report = LoadReport(
            table.name,
            table.append(valid_df.withColumns(defaults)),
            observer["orphans"],
        )
    log.info("%s", report)
    return report
