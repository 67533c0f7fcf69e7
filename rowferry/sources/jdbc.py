"""SQL database tables, read and written in parallel through Spark's JDBC data source."""

import logging
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rowferry.errors import ConfigurationError, RowferryError
from rowferry.functions.dates import UTC
from rowferry.functions.sql_text import literal, quoted
from rowferry.sources.database import Connection, JdbcSettings, transaction
from rowferry.sources.endpoint import Endpoint, to_storage_schema
from rowferry.sources.read_ranges import SPLITTABLE_TYPES, even_cuts, range_conditions
from rowferry.sources.rules import NO_RULES, TableRules
from rowferry.sources.table import Table

log = logging.getLogger(__name__)

ROWS_PER_INSERT = 1_000
ROWS_PER_FETCH = 10_000
MAX_STAGING_ATTEMPTS = 3

# Indexed string columns are sized to their longest value, with this minimum to fit future values.
_MIN_INDEXED_TEXT_WIDTH = 255
_MAX_VARCHAR_LENGTH = 32_672

_INTERNAL_TABLE_PREFIX = "rowferry_"
_LOADS_TABLE = f"{_INTERNAL_TABLE_PREFIX}loads"
_LOADS_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("table_name", "load")]
)


class JdbcEndpoint(Endpoint):
    """An endpoint for one database. Queries run on the server, in its own SQL dialect."""

    def __init__(
        self, spark: SparkSession, settings: JdbcSettings, *, read_only: bool = False
    ):
        super().__init__(spark, read_only)
        self.settings = settings

    def __str__(self) -> str:
        return repr(self.settings)

    def table_names(self) -> list[str]:
        with transaction(self.spark, self.settings) as conn:
            names = conn.table_names()
        return sorted(
            name for name in names if not name.startswith(_INTERNAL_TABLE_PREFIX)
        )

    def fitted(self, rules: TableRules, df: DataFrame) -> TableRules:
        """Infer missing widths for indexed string columns, since indexing requires a declared width."""
        string_columns = (
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        )
        unsized_columns = sorted(
            rules.indexed_columns().intersection(string_columns)
            - rules.text_widths.keys()
        )
        if not unsized_columns:
            return rules
        # Some databases measure length in UTF-16 code units, and a character can take two.
        length_exprs = (
            f"max(octet_length(encode({quoted(name)}, 'UTF-16BE'))) DIV 2"
            for name in unsized_columns
        )
        widths = (
            max(length or 0, _MIN_INDEXED_TEXT_WIDTH)
            for length in df.selectExpr(*length_exprs).first()
        )
        return replace(
            rules,
            text_widths={**rules.text_widths, **dict(zip(unsized_columns, widths))},
        )

    def read_relation(
        self, relation: str, partition_column: str | None = None
    ) -> DataFrame:
        """Read any relation valid in a FROM clause, optionally range-partitioned by a column."""
        reader = self.spark.read.options(
            **self.settings.options,
            **self.settings.dialect.read_options,
            fetchsize=ROWS_PER_FETCH,
            preferTimestampNTZ=True,
        )
        df = reader.jdbc(self.settings.url, relation)
        if partition_column:
            predicates = self._ranges(
                relation, df.select(quoted(partition_column)).schema[0]
            )
            df = reader.jdbc(self.settings.url, relation, predicates=predicates)
        return _convert_time_zone(df, UTC, _get_jvm_time_zone(self.spark))

    def _ranges(self, relation: str, field: StructField) -> list[str]:
        """Build range predicates, since Spark's built-in JDBC partitioning rejects TIMESTAMP_NTZ."""
        if not isinstance(field.dataType, SPLITTABLE_TYPES):
            raise ConfigurationError(
                f"{field.name} is no integer, decimal, date or time"
            )
        quoted_column = self.settings.dialect.name(field.name)
        with transaction(self.spark, self.settings) as conn:
            lower_bound, upper_bound = conn.first_row(
                f"SELECT MIN({quoted_column}), MAX({quoted_column}) FROM {relation}"
            )
        split_points = even_cuts(
            field.dataType, lower_bound, upper_bound, self.settings.connections
        )
        return range_conditions(self.settings.dialect, field.name, split_points)

    def _select(self, statement: str, partition_column: str | None) -> DataFrame:
        return self.read_relation(f"({statement}\n) query_result", partition_column)

    def _open(self, stored_name: str) -> Table:
        with transaction(self.spark, self.settings) as conn:
            rules = conn.rules(stored_name)
        schema = self.read_relation(self.settings.dialect.name(stored_name)).schema
        return JdbcTable(self, stored_name, to_storage_schema(schema), rules)

    @contextmanager
    def _building(
        self, name: str, schema: StructType, rules: TableRules
    ) -> Iterator[Table]:
        with _create_table_with_cleanup(
            self.spark, self.settings, name, schema, rules, keep=True
        ):
            yield JdbcTable(self, name, schema, rules)


class JdbcTable(Table):
    """A database table.

    Spark tasks commit independently, so they write to a staging table, which is then copied to the
    target in a single server-side transaction. The server populates any omitted columns.
    """

    def __init__(
        self, endpoint: JdbcEndpoint, name: str, schema: StructType, rules: TableRules
    ):
        super().__init__(endpoint, name, schema, rules)
        self._spark = endpoint.spark
        self._settings = endpoint.settings
        self._dialect = endpoint.settings.dialect
        self._sql_name = self._dialect.name(name)

    def read(self) -> DataFrame:
        """Read the table, range-partitioned by a numeric or temporal column if there is one.

        Indexed columns are preferred, followed by integer columns.
        """
        indexed_columns = [
            *self.rules.primary_key[:1],
            *(index.columns[0] for index in self.rules.indexes),
        ]
        integer_columns = (
            field.name
            for field in self.schema
            if isinstance(field.dataType, IntegralType)
        )
        candidates = (
            self.schema[name]
            for name in [*indexed_columns, *integer_columns, *self.schema.names]
        )
        splittable_columns = (
            field.name
            for field in candidates
            if isinstance(field.dataType, SPLITTABLE_TYPES)
        )
        return self.endpoint.read_relation(
            self._sql_name, next(splittable_columns, None)
        )

    def count(self) -> int:
        return self._ask_server("COUNT(*)", self._sql_name)

    def highest(self, column: str) -> int:
        return self._ask_server(f"MAX({self._dialect.name(column)})", self._sql_name)

    def append(self, df: DataFrame, *, load: str | None = None) -> int:
        self._require_writable()
        if load is not None and self.has_taken(load):
            return 0
        with self._staged(df) as staging_table, transaction(
            self._spark, self._settings
        ) as conn:
            if load is not None:
                values_sql = ", ".join(map(self._dialect.constant, (self.name, load)))
                conn.execute(
                    f"INSERT INTO {self._dialect.name(_LOADS_TABLE)} VALUES ({values_sql})"
                )
            return self._insert(conn, staging_table, df)

    def replace_all(self, df: DataFrame) -> int:
        with self._staged(df) as staging_table:
            return self._delete_and_insert("1 = 1", staging_table, df)

    def replace_days(self, df: DataFrame, column: str, days: Collection[date]) -> int:
        date_expr = f"CAST({self._dialect.name(column)} AS DATE)"
        date_filter = " OR ".join(
            f"{date_expr} = CAST('{day}' AS DATE)" for day in days
        )
        with self._staged(df) as staging_table:
            return self._delete_and_insert(date_filter or "1 = 0", staging_table, df)

    def replace_matching(self, df: DataFrame, key_columns: Sequence[str]) -> int:
        join_condition = " AND ".join(
            map(self._equals_staged, self.columns_named(key_columns))
        )
        with self._staged(df) as staging_table:
            delete_condition = (
                f"EXISTS (SELECT 1 FROM {staging_table} staged WHERE {join_condition})"
            )
            return self._delete_and_insert(delete_condition, staging_table, df)

    def _ask_server(self, aggregate_expr: str, relation: str) -> int:
        with transaction(self._spark, self._settings) as conn:
            (value,) = conn.first_row(f"SELECT {aggregate_expr} FROM {relation}")
        return int(value or 0)

    def _equals_staged(self, field: StructField) -> str:
        quoted_column = self._dialect.name(field.name)
        staged_expr = f"staged.{quoted_column}"
        if (
            isinstance(field.dataType, StringType)
            and "string" not in self._dialect.types
        ):
            # Strings are staged as CLOBs, which standard SQL cannot compare.
            staged_expr = f"CAST({staged_expr} AS VARCHAR({_MAX_VARCHAR_LENGTH}))"
        return f"{self._sql_name}.{quoted_column} = {staged_expr}"

    def _delete_and_insert(
        self, condition: str, staging_table: str, df: DataFrame
    ) -> int:
        with transaction(self._spark, self._settings) as conn:
            conn.execute(f"DELETE FROM {self._sql_name} WHERE {condition}")
            return self._insert(conn, staging_table, df)

    def _insert(self, conn: Connection, staging_table: str, df: DataFrame) -> int:
        provided_columns = list(self._given_values(df))
        columns_sql = self._dialect.names(provided_columns)
        rows_inserted = conn.execute(
            f"INSERT INTO {self._sql_name} ({columns_sql}) SELECT {columns_sql} FROM {staging_table}"
        )
        has_explicit_ids = rows_inserted and self.rules.auto_id in provided_columns
        if has_explicit_ids and not self._dialect.identity_follows_given_ids:
            id_column = self._dialect.name(self.rules.auto_id)
            (max_id,) = conn.first_row(f"SELECT MAX({id_column}) FROM {self._sql_name}")
            conn.execute(
                f"ALTER TABLE {self._sql_name} "
                f"ALTER COLUMN {id_column} RESTART WITH {int(max_id) + 1}"
            )
        return rows_inserted

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Yield the name of a staging table that contains each row exactly once.

        If an executor is lost after a task commits, the task is retried and writes duplicate rows.
        A row count check detects this, and the write is retried with a new staging table.
        """
        self._require_writable()
        column_exprs = self._given_values(df)
        df = df.selectExpr(
            *(f"{expr} AS {quoted(name)}" for name, expr in column_exprs.items())
        )
        for _ in range(MAX_STAGING_ATTEMPTS):
            name = f"{_INTERNAL_TABLE_PREFIX}staging_{uuid.uuid4().hex}"
            with _create_table_with_cleanup(
                self._spark, self._settings, name, df.schema, NO_RULES, keep=False
            ):
                staging_table = self._dialect.name(name)
                expected_count = self._send(df, staging_table)
                staged_count = self._ask_server("COUNT(*)", staging_table)
                if staged_count == expected_count:
                    yield staging_table
                    return
            log.warning(
                "Staged %d rows instead of %d for %s",
                staged_count,
                expected_count,
                self.name,
            )
        raise RowferryError(f"Could not stage each row for {self.name} exactly once")

    def _send(self, df: DataFrame, staging_table: str) -> int:
        df = _convert_time_zone(df, _get_jvm_time_zone(self._spark), UTC)
        # Use repartition rather than coalesce, which would also reduce upstream parallelism.
        row_counter = self._tally(df.repartition(self._settings.connections))
        row_counter.rows.write.format("jdbc").mode("append").save(
            **self._settings.options,
            **self._dialect.write_options,
            dbtable=staging_table,
            batchsize=ROWS_PER_INSERT,
        )
        return self._accepted_rows(row_counter)

    def has_taken(self, load: str) -> bool:
        """Return whether a load is already committed. Creates the loads table on first use."""
        quote_identifier = self._dialect.name
        to_literal = self._dialect.constant
        with transaction(self._spark, self._settings) as conn:
            if _LOADS_TABLE not in conn.table_names():
                widths = dict.fromkeys(_LOADS_SCHEMA.names, _MIN_INDEXED_TEXT_WIDTH)
                rules = TableRules(primary_key=tuple(widths), text_widths=widths)
                (table_ddl,) = self._dialect.create_statements(
                    _LOADS_TABLE, _LOADS_SCHEMA, rules
                )
                conn.execute(table_ddl)
            (match_count,) = conn.first_row(
                f"SELECT COUNT(*) FROM {quote_identifier(_LOADS_TABLE)} WHERE "
                f"{quote_identifier('table_name')} = {to_literal(self.name)} "
                f"AND {quote_identifier('load')} = {to_literal(load)}"
            )
        return int(match_count) > 0


@contextmanager
def _create_table_with_cleanup(
    spark: SparkSession,
    settings: JdbcSettings,
    name: str,
    schema: StructType,
    rules: TableRules,
    *,
    keep: bool,
) -> Iterator[None]:
    """Create a table, and drop it on exit if the ``with`` block fails or ``keep`` is false."""
    table_ddl, *index_ddls = settings.dialect.create_statements(name, schema, rules)
    with transaction(spark, settings) as conn:
        conn.execute(table_ddl)
    skip_drop = False
    try:
        for statement in index_ddls:
            with transaction(spark, settings) as conn:
                conn.execute(statement)
        yield
        skip_drop = keep
    finally:
        if not skip_drop:
            with transaction(spark, settings) as conn:
                conn.execute(f"DROP TABLE {settings.dialect.name(name)}")


def _get_jvm_time_zone(spark: SparkSession) -> str:
    zone_id = (
        getattr(spark._jvm, "java.time.ZoneId").systemDefault().normalized().getId()
    )
    return UTC if zone_id == "Z" else zone_id


def _convert_time_zone(df: DataFrame, from_zone: str, to_zone: str) -> DataFrame:
    """Convert TIMESTAMP_NTZ columns between time zones.

    This corrects the offset that arises because JDBC interprets these values in the JVM's time
    zone, while Spark treats them as UTC.
    """
    if from_zone == to_zone:
        return df
    zone_args = f"{literal(from_zone)}, {literal(to_zone)}"
    ntz_columns = (
        field.name for field in df.schema if field.dataType == TimestampNTZType()
    )
    return df.withColumns(
        {c: F.expr(f"convert_timezone({zone_args}, {quoted(c)})") for c in ntz_columns}
    )
