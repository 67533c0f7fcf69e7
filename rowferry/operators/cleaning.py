"""Table-level formatting for backups and cleaning for restores, implemented as projections."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField

from rowferry.functions.csv_text import encode_record
from rowferry.functions.dates import (
    TEMPORAL_TYPES,
    UTC,
    format_backup_timestamp,
    normalize_date,
    parse_known_formats,
    format_recognised_date,
    format_timestamp_ntz,
)
from rowferry.functions.free_form_dates import parse_free_form_timestamp
from rowferry.functions.sql_text import quoted, without_codegen
from rowferry.functions.text import is_blank


def encode_rows(df: DataFrame, time_zone: str = UTC) -> DataFrame:
    """Serialize each row to a ``record`` column in the backup CSV format."""
    return df.selectExpr(f"{encode_record(df.schema, time_zone)} AS record")


def format_timestamps(df: DataFrame, time_zone: str = UTC) -> DataFrame:
    """Format every date and timestamp column as a ``yyyy-MM-dd HH:mm:ss`` string."""
    return _transform_columns_by_type(
        df,
        TEMPORAL_TYPES,
        lambda field: format_backup_timestamp(
            quoted(field.name), field.dataType, time_zone
        ),
    )


def empty_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in all string columns. Whitespace and ``0`` are preserved."""
    return _transform_columns_by_type(
        df, StringType, lambda field: f"nullif({quoted(field.name)}, '')"
    )


def normalize_dates(
    df: DataFrame, column: str, output_column: str, time_zone: str = UTC
) -> DataFrame:
    """Normalize mixed-format date strings to one format, leaving unrecognised values unchanged."""
    return df.withColumn(output_column, expr(normalize_date(quoted(column), time_zone)))


def count_unrecognised_dates(df: DataFrame, column: str) -> int:
    """Count the values that ``normalize_dates`` cannot parse and would leave unchanged."""
    return df.filter(is_unrecognised_date(column)).count()


def is_unrecognised_date(column: str, normalized_column: str | None = None) -> str:
    """Return a predicate for unparseable dates. Pass ``normalized_column`` to skip most parsing."""
    text = quoted(column)
    is_unparseable = (
        f"NOT {is_blank(text)} AND ({format_recognised_date(text)}) IS NULL"
    )
    return (
        f"{quoted(normalized_column)} = {text} AND {is_unparseable}"
        if normalized_column
        else is_unparseable
    )


def parse_dates_with_fallback(
    df: DataFrame, column: str, output_column: str, time_zone: str = UTC
) -> DataFrame:
    """Parse date strings using the documented formats, falling back to free-form parsing.

    Adds ``output_column`` (a valid timestamp in the backup format, or null) and ``date_outcome``
    (``empty``, ``documented``, ``rescued`` or ``unreadable``).
    """
    text = quoted(column)
    known_format_expr = format_timestamp_ntz(parse_known_formats(text, time_zone))
    fallback_expr = format_timestamp_ntz(parse_free_form_timestamp(text, time_zone))
    return (
        df.selectExpr(
            "*",
            f"IF({without_codegen(f'{text} IS NULL')}, NULL, {known_format_expr}) AS _documented",
        )
        .selectExpr(
            "*",
            f"IF(_documented IS NULL AND {text} <> '', {fallback_expr}, NULL) AS _rescued",
        )
        .selectExpr(
            *map(quoted, df.columns),
            f"coalesce(_documented, _rescued) AS {quoted(output_column)}",
            f"""CASE WHEN _documented IS NOT NULL THEN 'documented'
                     WHEN _rescued IS NOT NULL THEN 'rescued'
                     WHEN NOT {is_blank(text)} THEN 'unreadable'
                     ELSE 'empty' END AS date_outcome""",
        )
    )


def _transform_columns_by_type(
    df: DataFrame,
    types: type | tuple[type, ...],
    transform: Callable[[StructField], str],
) -> DataFrame:
    return df.selectExpr(
        *(
            (
                f"{transform(field)} AS {quoted(field.name)}"
                if isinstance(field.dataType, types)
                else quoted(field.name)
            )
            for field in df.schema
        )
    )
