"""Base class for endpoints: collections of named tables used as a job's source or target."""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NullType, StringType, StructField, StructType

from rowferry.errors import (
    ConfigurationError,
    InvalidQuery,
    NotWritable,
    TableExists,
    TableNotFound,
)
from rowferry.functions.sql_text import quoted
from rowferry.sources.query_guard import run_guarded_sql, validate_select_statement
from rowferry.sources.rules import NO_RULES, TableRules
from rowferry.sources.table import Table, find_duplicate_names


class Endpoint(ABC):
    """A collection of tables with case-insensitive lookup by name.

    Attributes:
        clock: Returns the current UTC time as a naive datetime, for computed column defaults.
    """

    def __init__(self, spark: SparkSession, read_only: bool):
        self.spark = spark
        self.read_only = read_only
        self.clock: Callable[[], datetime] = lambda: datetime.now(UTC).replace(
            tzinfo=None
        )

    @abstractmethod
    def table_names(self) -> list[str]:
        """Return the stored names of all tables."""

    def find(self, name: str) -> str | None:
        """Return a table's stored name, preferring an exact match, or None if it is not found."""
        names = self.table_names()
        if name in names:
            return name
        return next(
            (
                stored_name
                for stored_name in names
                if stored_name.lower() == name.lower()
            ),
            None,
        )

    def table(self, name: str) -> Table:
        stored_name = self.find(name)
        if stored_name is None:
            raise TableNotFound(f"Table {name} not found in {self}")
        return self._open(stored_name)

    def read(self, name: str) -> DataFrame:
        """Read all rows of a table."""
        return self.table(name).read()

    def query(self, sql: str, partition_column: str | None = None) -> DataFrame:
        """Run a user-supplied SELECT. Any other statement is rejected before execution.

        Spark SQL that invokes a script or Java code is also rejected, as it could modify the source.

        Args:
            partition_column: An integer, decimal, date or timestamp column of the result. Database
                endpoints read ranges of it in parallel, which does not preserve the query's row
                order. Other endpoints always read in parallel.
        """
        result_df = self._select(validate_select_statement(sql), partition_column)
        if duplicates := find_duplicate_names(result_df.columns):
            raise InvalidQuery(
                f"Give distinct names to the result columns {', '.join(duplicates)}"
            )
        return result_df

    def create(
        self, name: str, schema: StructType, rules: TableRules = NO_RULES
    ) -> Table:
        """Create an empty table and return it with its metadata reloaded from the endpoint."""
        with self.building(name, schema, rules):
            pass
        return self.table(name)

    def fitted(self, rules: TableRules, df: DataFrame) -> TableRules:
        """Return the rules plus any endpoint-specific settings needed to create a table for ``df``."""
        return rules

    def table_or_create(self, name: str, schema: StructType) -> Table:
        """Return the named table, creating it without rules if it does not exist."""
        return self.table(name) if self.find(name) else self.create(name, schema)

    @contextmanager
    def building(
        self, name: str, schema: StructType, rules: TableRules = NO_RULES
    ) -> Iterator[Table]:
        """Yield a new table to load. The table is kept only if the ``with`` block succeeds."""
        if self.read_only:
            raise NotWritable(f"{self} is read-only")
        if not re.fullmatch(r"[^\W_][\w$-]*", name):
            raise ConfigurationError(f"{name!r} is not a valid table name")
        if stored_name := self.find(name):
            raise TableExists(f"Table {stored_name} already exists in {self}")
        rules.check_against(schema)
        for foreign_key in rules.foreign_keys:
            if foreign_key.parent.lower() != name.lower():
                self.table(foreign_key.parent).columns_named(foreign_key.parent_columns)
        with self._building(name, to_storage_schema(schema), rules) as table:
            yield table

    @abstractmethod
    def _open(self, stored_name: str) -> Table: ...

    @abstractmethod
    def _building(
        self, name: str, schema: StructType, rules: TableRules
    ) -> AbstractContextManager[Table]: ...

    def _select(self, statement: str, partition_column: str | None) -> DataFrame:
        """Run Spark SQL that references this endpoint's tables by name.

        Tables are bound as CTEs scoped to this statement, so two endpoints can use the same table
        names and the session's views are unaffected.
        """
        referenced_tables = [
            name
            for name in self.table_names()
            if re.search(rf"(?<!\w){re.escape(name)}(?!\w)", statement, re.IGNORECASE)
        ]
        if not referenced_tables:
            return run_guarded_sql(self.spark, statement)
        table_dfs = {
            f"table{i}": self._open(name).read()
            for i, name in enumerate(referenced_tables)
        }
        ctes = ", ".join(
            f"{quoted(name)} AS (SELECT * FROM {{{placeholder}}})"
            for name, placeholder in zip(referenced_tables, table_dfs, strict=True)
        )
        escaped_sql = statement.replace("{", "{{").replace("}", "}}")
        return run_guarded_sql(self.spark, f"WITH {ctes}\n{escaped_sql}", **table_dfs)


def to_storage_schema(schema: StructType) -> StructType:
    """Keep only column names and types. NullType columns, as in ``SELECT NULL``, become strings."""
    fields = []
    for field in schema.toNullable():
        is_null_type = isinstance(field.dataType, NullType)
        fields.append(
            StructField(field.name, StringType() if is_null_type else field.dataType)
        )
    return StructType(fields)
