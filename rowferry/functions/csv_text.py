"""Encoding and parsing for the backup CSV dialect.

The writer quotes every non-null value, escapes embedded quotes by doubling them and writes null as
an empty field. The parser is lenient because backups get edited by hand: a quote anywhere in a
field toggles quoting, an unclosed quote ends with the record, and backslashes and spaces are
ordinary characters. Spark's CSV source can neither write nor read this exact dialect.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StructType,
)

from rowferry.functions.dates import TEMPORAL_TYPES, UTC, format_backup_timestamp
from rowferry.functions.sql_text import literal, quoted, without_codegen
from rowferry.functions.text import count_occurrences, trim_whitespace, remove_suffix

NESTED_TYPES = (ArrayType, MapType, StructType)

# Possessive quantifiers keep matching linear-time and avoid stack overflows on any input.
_FIELD_PATTERN = r',((?:"[^"]*+"?|[^",]++)*+)'
_RECORD_PATTERN = (
    r'(\A[^\n]*+|(?!\z)(?:"[^"]*+"|[^"\n]++|"(?:[^\n]++|\n(?!\z))*+)*+)(?:\n|\z)'
)
_QUOTED_SEGMENT_PATTERN = r'"((?:[^"]++|"")*+)"?'

_QUOTE = literal('"')
_ESCAPED_QUOTE = literal('""')
_UNQUOTED_TYPES = (NumericType, BooleanType, BinaryType, *TEMPORAL_TYPES)
_BACKUP_TIMESTAMP_BYTES = len("2026-03-14 08:05:00")


def format_value(value: str, data_type: DataType, time_zone: str = UTC) -> str:
    """Format a value for backup: timestamps to the second, binary as hex, nested types as JSON."""
    if isinstance(data_type, TEMPORAL_TYPES):
        return format_backup_timestamp(value, data_type, time_zone)
    if isinstance(data_type, BinaryType):
        return f"hex({value})"
    if isinstance(data_type, NESTED_TYPES):
        return f"to_json({value})"
    return f"CAST({value} AS STRING)"


def header_line(schema: StructType) -> str:
    """Return the CSV header line as a plain string, not a SQL expression."""
    return ",".join(schema.names)


def encode_record(schema: StructType, time_zone: str = UTC) -> str:
    """Encode the schema's columns as one CSV record, without a line terminator."""
    fields = []
    for column in schema:
        text = format_value(quoted(column.name), column.dataType, time_zone)
        if not isinstance(column.dataType, _UNQUOTED_TYPES):
            text = f"replace({text}, {_QUOTE}, {_ESCAPED_QUOTE})"
        fields.append(f"coalesce(concat({_QUOTE}, {text}, {_QUOTE}), '')")
    return f"concat_ws({without_codegen(literal(','))}, {', '.join(fields)})"


def encoded_record_size(schema: StructType) -> str:
    """Compute the UTF-8 size of the ``encode_record`` output without building the record.

    The size includes the line terminator.
    """
    sizes = [f"{len(schema)}L"]
    for column in schema:
        value = quoted(column.name)
        text = format_value(value, column.dataType)
        if isinstance(column.dataType, TEMPORAL_TYPES):
            size = str(_BACKUP_TIMESTAMP_BYTES)
        elif isinstance(column.dataType, _UNQUOTED_TYPES):
            size = f"octet_length({text})"
        else:
            size = f"octet_length(replace({text}, {_QUOTE}, {_ESCAPED_QUOTE}))"
        sizes.append(f"IF({value} IS NULL, 0, 2 + {size})")
    return f"({' + '.join(sizes)})"


def normalize_header(line: str) -> str:
    """Trim, unquote and lowercase each column name in a header line.

    The line is split on every comma, quoted or not, so the result is a plain comma-separated list.
    """
    clean_name = f"lower(replace({trim_whitespace('name')}, {_QUOTE}, ''))"
    return f"array_join(transform(split({line}, ','), name -> {clean_name}), ',')"


def count_header_columns(header: str) -> str:
    """Count the columns in a normalized header."""
    return f"({count_occurrences(header, ',')} + 1)"


def find_header_position(header: str, column: str) -> str:
    """Return the 1-based position of a column in a normalized header, or 0 if it is missing."""
    return f"find_in_set({literal(column.lower())}, {header})"


def split_records(content: str) -> str:
    """Split file content into the header line and records. Quoted values may span lines."""
    return f"regexp_extract_all({content}, {literal(_RECORD_PATTERN)}, 1)"


def split_fields(record: str) -> str:
    """Split a record into raw, still quoted fields. One trailing CR is dropped as a line ending."""
    stripped = remove_suffix(record, "\r")
    return f"regexp_extract_all(concat(',', {stripped}), {literal(_FIELD_PATTERN)}, 1)"


def unquote_field(field: str) -> str:
    """Remove the quotes from a raw field, unescaping doubled quotes inside quoted segments."""
    unquoted = f"regexp_replace({field}, {literal(_QUOTED_SEGMENT_PATTERN)}, '$1')"
    unescaped = f"replace({unquoted}, {_ESCAPED_QUOTE}, {_QUOTE})"
    return f"IF(contains({field}, {_ESCAPED_QUOTE}), {unescaped}, replace({field}, {_QUOTE}, ''))"


def has_unbalanced_quotes(line: str) -> str:
    """Check whether a line has an odd number of quotes, i.e. opens or closes a multiline value."""
    return "(" + count_occurrences(line, '"') + " % 2 = 1)"
