"""Coercion of backup strings to the target table's types. Types are never inferred from values."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampType,
)

from rowferry.functions.csv_text import NESTED_TYPES
from rowferry.functions.dates import TEMPORAL_TYPES, UTC, parse_known_formats
from rowferry.functions.free_form_dates import parse_free_form_timestamp
from rowferry.functions.sql_text import literal
from rowferry.functions.text import is_blank, matches_fully

# Accepted numeric and binary formats. Spark's casts are more lenient, allowing "1e3" and "5d".
INTEGER = r" *+[+-]?\d++ *+"
DECIMAL = r" *+[+-]?\d++(?:\.\d++)? *+"
FLOAT_PATTERN = (
    r" *+(?:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|Infinity)|NaN) *+"
)
HEX_PATTERN = r"(?:\p{XDigit}{2})++"

_TYPE_CATEGORIES = (
    (IntegralType, "integer"),
    (DecimalType, "decimal"),
    (FractionalType, "floating"),
    (DateType, "date"),
    (TEMPORAL_TYPES, "timestamp"),
    (NESTED_TYPES, "json"),
    (StringType, "text"),
)


@dataclass(frozen=True)
class DateReading:
    """Date parsing options: the target time zone and whether to fall back to free-form parsing."""

    time_zone: str = UTC
    free_form: bool = False


DEFAULT_DATE_OPTIONS = DateReading()


def get_type_category(data_type: DataType) -> str:
    """Return the category name used for a data type in reports."""
    categories = (
        name for types, name in _TYPE_CATEGORIES if isinstance(data_type, types)
    )
    return next(categories, data_type.typeName())


def coerce_text(
    text: str, data_type: DataType, date_options: DateReading = DEFAULT_DATE_OPTIONS
) -> str:
    """Cast a string to ``data_type``, returning null if it is empty or invalid."""
    cast_expr = f"try_cast({text} AS {data_type.simpleString()})"
    if isinstance(data_type, TEMPORAL_TYPES):
        return _coerce_temporal(text, data_type, date_options)
    if isinstance(data_type, IntegralType):
        return f"IF({matches_fully(text, INTEGER)}, {cast_expr}, NULL)"
    if isinstance(data_type, DecimalType):
        return f"IF({matches_fully(text, DECIMAL)}, {cast_expr}, NULL)"
    if isinstance(data_type, FractionalType):
        return f"IF({matches_fully(text, FLOAT_PATTERN)}, {cast_expr}, NULL)"
    if isinstance(data_type, BinaryType):
        return f"IF({matches_fully(text, HEX_PATTERN)}, unhex({text}), NULL)"
    if isinstance(data_type, NESTED_TYPES):
        parsed = f"from_json({text}, {literal(data_type.json())})"
        return f"IF(try_parse_json({text}) IS NULL, NULL, {parsed})"
    return f"IF({text} = '', NULL, {cast_expr})"


def is_coercion_failure(text: str, coerced: str, data_type: DataType) -> str:
    """Check whether a non-empty string was coerced to a null or out-of-range value."""
    if isinstance(data_type, StringType):
        return "false"
    if isinstance(data_type, TEMPORAL_TYPES):
        out_of_range = f"{coerced} < '0001-01-01' OR {coerced} > '9999-12-31 23:59:59'"
        return f"IF({coerced} IS NULL, coalesce(NOT {is_blank(text)}, false), {out_of_range})"
    return f"({coerced} IS NULL AND coalesce({text} <> '', false))"


def _coerce_temporal(text: str, data_type: DataType, options: DateReading) -> str:
    parsed = parse_known_formats(text, options.time_zone)
    if options.free_form:
        parsed = (
            f"coalesce({parsed}, {parse_free_form_timestamp(text, options.time_zone)})"
        )
    if isinstance(data_type, DateType):
        parsed = f"CAST({parsed} AS DATE)"
    if isinstance(data_type, TimestampType):
        parsed = f"try_cast(concat(string({parsed}), ' ', {literal(options.time_zone)}) AS TIMESTAMP)"
    return f"IF({text} <> '', {parsed}, NULL)"
