"""Row-level expressions for comparison, hashing and size measurement."""

from collections.abc import Iterable

from pyspark.sql.types import DataType, MapType, StringType, StructField, StructType

from rowferry.functions.sql_text import literal, quoted

# Dates and timestamps serialize to 24 characters in JSON, e.g. 2026-03-14T08:05:00.750Z.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "dateFormat": "yyyy-MM-dd'T00:00:00.000Z'",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
}


def to_comparison_key(
    value: str, data_type: DataType, collation: str | None = None
) -> str:
    """Convert a value to a grouping or join key, applying an optional collation to strings."""
    if isinstance(data_type, MapType):
        return f"array_sort(map_entries({value}))"
    if collation and isinstance(data_type, StringType):
        return f"collate({value}, {literal(collation)})"
    return value


def hash_columns(columns: Iterable[StructField], seed: int = 0) -> str:
    """Compute a 64-bit hash of the columns. Different seeds produce different hashes.

    Spark's hash skips nulls, so each value is hashed with a null flag. Otherwise ``(NULL, 'a')``
    and ``('a', NULL)`` would collide.
    """
    hash_inputs = [str(seed)]
    for column in columns:
        value = quoted(column.name)
        hash_inputs += [f"{value} IS NULL", to_comparison_key(value, column.dataType)]
    return f"xxhash64({', '.join(hash_inputs)})"


def json_length(schema: StructType) -> str:
    """Compute the length of the row serialized as compact JSON, in UTF-16 code units."""
    columns = ", ".join(map(quoted, schema.names))
    options = ", ".join(
        literal(item) for option in _JSON_OPTIONS.items() for item in option
    )
    return f"(octet_length(encode(to_json(struct({columns}), map({options})), 'UTF-16BE')) DIV 2)"
