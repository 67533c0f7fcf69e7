"""Base class for named tables with atomic writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from graphlib import CycleError, TopologicalSorter
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from rowferry.errors import (
    ColumnMismatch,
    ConfigurationError,
    ForeignKeyViolation,
    NotNullViolation,
    NotWritable,
)
from rowferry.functions.sql_text import all_of, any_null, is_in, literal, quoted
from rowferry.runtime.balance import repartition_with_salt
from rowferry.runtime.frames import RowCountObserver, run_concurrently
from rowferry.runtime.joins import join_aggregate
from rowferry.runtime.numbering import add_row_numbers
from rowferry.runtime.scratch import ScratchDir
from rowferry.sources.rules import ForeignKey, TableRules

if TYPE_CHECKING:
    from rowferry.sources.endpoint import Endpoint

RULE_VIOLATION = "broken_rule"


class Table(ABC):
    """A table in an endpoint. Supports only one writer at a time.

    Writes match columns by name (case-insensitive) and cast them to the table's types. Missing
    columns get their default, a generated ID or null. Every write returns the number of rows
    written and is atomic: on failure the table is left unchanged.
    """

    remembers_loads = True

    def __init__(
        self, endpoint: Endpoint, name: str, schema: StructType, rules: TableRules
    ):
        self.endpoint = endpoint
        self.name = name
        self.schema = schema
        self.rules = rules
        self.writable = not endpoint.read_only

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table's current rows."""

    @abstractmethod
    def append(self, df: DataFrame, *, load: str | None = None) -> int:
        """Append rows. Passing a ``load`` ID makes this idempotent: a retry writes nothing."""

    def has_taken(self, load: str) -> bool:
        """Return whether the load with this ID has been committed."""
        return False

    def replace_all(self, df: DataFrame) -> int:
        """Overwrite the entire table."""
        raise NotWritable(f"{self.name} can only be appended to")

    def replace_days(self, df: DataFrame, column: str, days: Collection[date]) -> int:
        """Overwrite the rows whose ``column`` falls on one of the given days."""
        retained_df = self.read().filter(
            f"NOT coalesce({build_date_predicate(column, days)}, false)"
        )
        return self._rewrite(retained_df, df)

    def replace_matching(self, df: DataFrame, key: Sequence[str]) -> int:
        """Upsert rows, replacing any existing rows with the same key."""
        return self._rewrite(
            self.read().join(df.select(*key), list(key), "left_anti"), df
        )

    def read_days(self, column: str, days: Collection[date]) -> DataFrame:
        """Return the rows whose ``column`` falls on one of the given days."""
        return self.read().filter(build_date_predicate(column, days))

    def arranged(self, df: DataFrame) -> DataFrame:
        """Repartition multi-day data to avoid writing many small files to a date-partitioned table."""
        column = self.rules.day_column
        return repartition_with_salt(df, f"date({quoted(column)})") if column else df

    def count(self) -> int:
        return self.read().count()

    def highest(self, column: str) -> int:
        """Return the maximum value of an ID column, or 0 if the table is empty."""
        return self.read().selectExpr(f"coalesce(max({quoted(column)}), 0)").first()[0]

    def columns_named(self, names: Sequence[str]) -> list[StructField]:
        """Resolve names to schema fields case-insensitively, rejecting unknown or duplicate names."""
        fields_by_name = {field.name.lower(): field for field in self.schema}
        if unknown := [name for name in names if name.lower() not in fields_by_name]:
            raise ColumnMismatch(f"{self.name} has no column {', '.join(unknown)}")
        if duplicates := find_duplicate_names(names):
            raise ColumnMismatch(
                f"Column given more than once: {', '.join(duplicates)}"
            )
        return [fields_by_name[name.lower()] for name in names]

    def default_of(self, field: StructField) -> str:
        """Return a SQL expression for the column's default. Time defaults use the current time."""
        value = self.rules.defaults.get(field.name)
        if field.name in self.rules.time_defaults:
            value = f"{self.endpoint.clock().isoformat()}Z"
        return f"CAST({literal(value)} AS {field.dataType.simpleString()})"

    def with_broken_rule(self, df: DataFrame) -> DataFrame:
        """Add a ``broken_rule`` column naming a foreign key the row violates, or null if none."""
        checked_df = df.withColumn(RULE_VIOLATION, lit(None).cast("string"))
        for fk in self.rules.foreign_keys:
            join_keys = dict(
                zip(fk.parent_columns, map(quoted, fk.columns), strict=True)
            )
            parent_keys_df = self._parent_keys(fk, df).withColumn(
                "_has_parent", lit(True)
            )
            is_orphan = f"_has_parent IS NULL AND NOT {any_null(fk.columns)}"
            violation = F.expr(f"IF({is_orphan}, {literal(str(fk))}, {RULE_VIOLATION})")
            joined_df = join_aggregate(checked_df, parent_keys_df, join_keys, "left")
            checked_df = joined_df.withColumn(RULE_VIOLATION, violation).drop(
                "_has_parent"
            )
        return checked_df

    def _parent_keys(self, fk: ForeignKey, df: DataFrame) -> DataFrame:
        columns = list(map(quoted, fk.parent_columns))
        if fk.parent.lower() == self.name.lower():
            return self.read().select(*columns).union(df.select(*columns)).distinct()
        return self.endpoint.read(fk.parent).select(*columns).distinct()

    def _require_writable(self) -> None:
        if not self.writable:
            raise NotWritable(f"{self.name} is read-only")

    def _given_values(self, df: DataFrame) -> dict[str, str]:
        """Map each table column present in ``df`` to a SQL expression of the table's type."""
        column_exprs = {}
        for source_field, target_field in zip(
            df.schema, self.columns_named(df.columns), strict=True
        ):
            expr = quoted(source_field.name)
            target_type = target_field.dataType.simpleString()
            same_type = source_field.dataType.simpleString() == target_type
            column_exprs[target_field.name] = (
                expr if same_type else f"CAST({expr} AS {target_type})"
            )
        return column_exprs

    @contextmanager
    def _completed(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield ``df`` conformed to the table schema, ready to write without another shuffle."""
        self._require_writable()
        input_exprs = self._given_values(df)
        column_exprs = {
            field.name: self.default_of(field) for field in self.schema
        } | input_exprs
        df = df.selectExpr(
            *(f"{expr} AS {quoted(name)}" for name, expr in column_exprs.items())
        )
        if self.rules.foreign_keys:
            violation = (
                self.with_broken_rule(df).select(RULE_VIOLATION).dropna().first()
            )
            if violation:
                raise ForeignKeyViolation(
                    f"A row for {self.name} breaks {violation[0]}"
                )

        id_column = self.rules.auto_id
        if id_column is None or id_column in input_exprs:
            yield df
            return
        with ScratchDir.temporary(df.sparkSession) as scratch:
            max_id, numbered_df = run_concurrently(
                df.sparkSession,
                lambda: self.highest(id_column),
                lambda: add_row_numbers(df, "_place", scratch=scratch),
            )
            new_id = (col("_place") + max_id).cast(self.schema[id_column].dataType)
            yield numbered_df.withColumn(id_column, new_id).drop("_place")

    def _tally(self, df: DataFrame) -> RowCountObserver:
        not_null_columns = [
            column for column in self.rules.not_null if column in df.columns
        ]
        return RowCountObserver(
            df, offered="true", violating=any_null(not_null_columns)
        )

    def _accepted_rows(self, observer: RowCountObserver) -> int:
        """Return the row count of a staged load, raising if it violates a NOT NULL constraint."""
        if observer["violating"]:
            raise NotNullViolation(
                self.name, observer["offered"], observer["violating"]
            )
        return observer["offered"]

    @contextmanager
    def _fixed(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield the conformed rows, materialized so they can be reused within the ``with`` block."""
        with ScratchDir.temporary(df.sparkSession) as scratch, self._completed(
            df
        ) as conformed_df:
            yield scratch.pin(conformed_df)

    def _rewrite(self, retained_df: DataFrame, df: DataFrame) -> int:
        with self._fixed(df) as new_df:
            self.replace_all(new_df.unionByName(retained_df))
            return new_df.count()


def group_by_dependency_level(tables: Sequence[Table]) -> Iterator[list[Table]]:
    """Yield tables in topological levels, with foreign key parents before their children."""
    tables_by_name = {table.name.lower(): table for table in tables}
    sorter = TopologicalSorter()
    for name, table in tables_by_name.items():
        parents = {fk.parent.lower() for fk in table.rules.foreign_keys}
        sorter.add(name, *(parents & tables_by_name.keys()) - {name})
    try:
        sorter.prepare()
    except CycleError as error:
        raise ConfigurationError(
            f"Foreign keys form a cycle: {error.args[1]}"
        ) from None
    while level := sorter.get_ready():
        yield [tables_by_name[name] for name in level]
        sorter.done(*level)


def find_duplicate_names(names: Sequence[str]) -> list[str]:
    """Return the names that occur more than once, ignoring case."""
    return [
        name
        for name, count in Counter(name.lower() for name in names).items()
        if count > 1
    ]


def build_date_predicate(column: str, days: Collection[date]) -> str:
    """Build a SQL predicate matching the given days, with range bounds to enable scan pruning."""
    if not days:
        return "false"
    quoted_column = quoted(column)
    return all_of(
        [
            f"{quoted_column} >= {literal(min(days))}",
            f"{quoted_column} < {literal(max(days) + timedelta(days=1))}",
            is_in(f"CAST({quoted_column} AS DATE)", days),
        ]
    )
