"""Helpers shared by the tests."""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowferry.sources.endpoint import Endpoint
from rowferry.sources.rules import NO_RULES, TableRules
from rowferry.sources.table import Table


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def stored(
    endpoint: Endpoint,
    name: str,
    schema_ddl: str,
    rows: Sequence[tuple] = (),
    rules: TableRules = NO_RULES,
) -> Table:
    """Create a table on the endpoint and populate it with the given rows."""
    df = create_df(endpoint.spark, schema_ddl, rows)
    table = endpoint.create(name, df.schema, endpoint.fitted(rules, df))
    if rows:
        table.append(df)
    return table


def to_multiset(rows: DataFrame | Table | Sequence[tuple]) -> Counter:
    """Convert rows to a multiset, so comparisons ignore order but count duplicates."""
    if isinstance(rows, Table):
        rows = rows.read()
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def read_data_files(directory: Path | str) -> dict[str, bytes]:
    """Return the contents of each file Spark would read under a directory, sorted by path."""
    root = Path(str(directory).removeprefix("file:"))
    paths = (
        path.relative_to(root) for path in sorted(root.rglob("*")) if path.is_file()
    )
    return {
        str(path): (root / path).read_bytes()
        for path in paths
        if not any(
            part.startswith(("_", ".")) and "=" not in part for part in path.parts
        )
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final, untruncated adaptive physical plan."""
    limits = {
        "spark.sql.maxMetadataStringLength": 9000,
        "spark.sql.debug.maxToStringFields": 900,
    }
    with settings(df.sparkSession, limits), redirect_stdout(StringIO()) as stdout:
        df.collect()
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


def run_duckdb_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match.

    Row order is ignored, and floats are compared to nine significant digits.
    """
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    actual_rows = _counted(actual)
    expected_rows = _counted(expected)
    extra = list(actual_rows - expected_rows)[:3]
    missing = list(expected_rows - actual_rows)[:3]
    assert not extra and not missing, f"surplus rows {extra}, missing rows {missing}"


def _counted(table: pa.Table) -> Counter:
    def normalize(value: object) -> object:
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else float(f"{value:.9g}")
        return value

    return Counter(
        zip(*([normalize(v) for v in column.to_pylist()] for column in table.columns))
    )
