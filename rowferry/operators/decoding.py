"""Decode backup records against a target schema and report why records are rejected.

These transformations take a records DataFrame (see ``sources.csv_records``). Fields are mapped to
columns using each file's own header, so files with different headers are decoded in one pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from rowferry.functions.coercion import (
    DEFAULT_DATE_OPTIONS,
    DateReading,
    coerce_text,
    is_coercion_failure,
    get_type_category,
)
from rowferry.functions.csv_text import (
    header_line,
    count_header_columns,
    find_header_position,
    split_fields,
    unquote_field,
)
from rowferry.functions.sql_text import any_of, literal, quoted, without_codegen
from rowferry.runtime.frames import exprs
from rowferry.sources.csv_records import SKIPPED_FILE
from rowferry.sources.rules import NO_RULES, TableRules

_HEADER_NAMES_EXPR = "split(header, ',')"
_HEADER_WIDTH_EXPR = count_header_columns("header")


def parse_record_fields(records_df: DataFrame) -> DataFrame:
    """Explode data records, even malformed ones, into one row per field with its header name."""
    return (
        records_df.filter("line_no > 1 AND header IS NOT NULL")
        .selectExpr("*", f"{without_codegen(_HEADER_NAMES_EXPR)} AS names")
        .selectExpr("*", f"posexplode({split_fields('text')}) AS (place, field)")
        .selectExpr(
            "file_id",
            "line_no",
            "place + 1 AS ordinal",
            "get(names, place) AS column_name",
            f"{unquote_field('field')} AS field_text",
        )
    )


def add_raw_fields(records_df: DataFrame, *names: str) -> DataFrame:
    """Return the data records with the named fields added as unvalidated string columns."""
    fields = (
        f"get(fields, {find_header_position('header', name)} - 1)" for name in names
    )
    field_exprs = (
        f"{unquote_field(field)} AS {quoted(name)}"
        for name, field in zip(names, fields)
    )
    split_df = records_df.filter("line_no > 1").selectExpr(
        "*", f"{split_fields('text')} AS fields"
    )
    return split_df.selectExpr("* EXCEPT (fields)", *field_exprs)


def add_field_counts(records_df: DataFrame) -> DataFrame:
    """Return actual and expected field counts for each data record in files with a header."""
    return records_df.filter("line_no > 1 AND header IS NOT NULL").selectExpr(
        "file_id",
        "line_no",
        f"size({split_fields('text')}) AS found_fields",
        f"{_HEADER_WIDTH_EXPR} AS expected_fields",
        "text AS line_text",
    )


def validate_headers(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Return each file's header, its missing target columns and a validation ``verdict``.

    The verdict is ``empty``, ``unknown_column``, ``repeated_column``, ``no_data`` or ``ok``.
    """
    missing_columns = ", ".join(
        f"IF({find_header_position('header', name)} > 0, NULL, {literal(name)})"
        for name in schema.names
    )
    return (
        records_df.filter("header IS NOT NULL")
        .groupBy("file_id", "header")
        .agg(
            *exprs(
                "count_if(line_no > 1) AS data_lines", "bool_and(text = '') AS is_empty"
            )
        )
        .selectExpr(
            "file_id",
            "header AS header_names",
            "data_lines",
            f"concat_ws(',', {missing_columns}) AS absent_columns",
            f"""CASE WHEN is_empty THEN 'empty'
                     WHEN {_has_unknown_column_expr(schema)} THEN 'unknown_column'
                     WHEN size(array_distinct({_HEADER_NAMES_EXPR})) < {_HEADER_WIDTH_EXPR} THEN 'repeated_column'
                     WHEN data_lines = 0 THEN 'no_data'
                     ELSE 'ok' END AS verdict""",
        )
    )


def decode_records(
    records_df: DataFrame,
    schema: StructType,
    rules: TableRules = NO_RULES,
    dates: DateReading = DEFAULT_DATE_OPTIONS,
) -> DataFrame:
    """Parse and validate records against a target schema without a shuffle. Output columns:

    * ``file_id``, ``line_no``, ``text``, ``header`` and ``piece``: unchanged from the input.
    * ``verdict``: the first match among ``header``, ``continued`` (a continuation fragment of a
      rejected record), ``refused`` (the file's header is missing or invalid), ``malformed`` (wrong
      field count), ``bad_value`` and ``accepted``.
    * ``refusal``: ``no_header``, ``unknown_column``, ``repeated_column`` or null.
    * ``found_fields`` and ``well_formed``: the field count, and whether it matches the header's.
    * ``bad_fields``: the ``column_name``, ``field_text`` and ``target_kind`` of each invalid value,
      or null if there are none.
    * ``row``: a struct of the target columns. Empty fields are null; missing columns use defaults.
    """
    decoders = [
        _ColumnDecoder(index, field, rules) for index, field in enumerate(schema)
    ]
    header_error_expr = f"""CASE
        WHEN header IS NULL THEN {without_codegen(literal("no_header"))}
        WHEN {" + ".join(f"int({decoder.position} > 0)" for decoder in decoders)} = width THEN NULL
        WHEN {_has_unknown_column_expr(schema)} THEN 'unknown_column'
        ELSE 'repeated_column' END"""
    verdict_expr = """CASE
        WHEN line_no <= 1 THEN 'header'
        WHEN piece > 0 THEN 'continued'
        WHEN refusal IS NOT NULL THEN 'refused'
        WHEN NOT well_formed THEN 'malformed'
        WHEN bad_fields IS NOT NULL THEN 'bad_value'
        ELSE 'accepted' END"""
    # Fast path: exported files have a header that matches the schema, so no lookups are needed.
    header_matches = f"header = {literal(header_line(schema).lower())}"
    errors_expr = f"array_compact(array({', '.join(decoder.complaint() for decoder in decoders)}))"
    record_columns = ("file_id", "line_no", "text", "header", "piece")
    return (
        records_df.selectExpr(
            *record_columns,
            "counted_fields",
            f"IF({header_matches}, {len(decoders)}, {without_codegen(_HEADER_WIDTH_EXPR)}) AS width",
            f"{split_fields('text')} AS fields",
            *(decoder.locate(header_matches) for decoder in decoders),
        )
        .selectExpr(
            *record_columns,
            f"{header_error_expr} AS refusal",
            "coalesce(counted_fields, size(fields)) AS found_fields",
            "coalesce(counted_fields, size(fields)) <=> width AS well_formed",
            f"struct({', '.join(decoder.extract() for decoder in decoders)}) AS texts",
        )
        .selectExpr(
            "* EXCEPT (refusal)",
            f"IF(refusal IS NULL, NULL, {without_codegen('refusal')}) AS refusal",
            f"struct({', '.join(decoder.convert(dates) for decoder in decoders)}) AS row",
        )
        .selectExpr(
            "* EXCEPT (texts)",
            f"IF({any_of(decoder.failed() for decoder in decoders)}, {errors_expr}, NULL) AS bad_fields",
        )
        # Predicate pushdown through a projection inlines every referenced expression, which would
        # parse each record dozens of times. A generator acts as a barrier to that pushdown.
        .selectExpr(
            "* EXCEPT (row)", f"inline(array(struct({verdict_expr} AS verdict, row)))"
        )
    )


def filter_accepted_records(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded records that passed validation and can be restored."""
    return decoded_df.filter("verdict = 'accepted'")


def find_type_errors(decoded_df: DataFrame) -> DataFrame:
    """Return one row per field that fails type conversion in an otherwise valid record."""
    return decoded_df.filter("verdict = 'bad_value'").selectExpr(
        "file_id", "line_no", "inline_outer(bad_fields)"
    )


def summarize_files(decoded_df: DataFrame) -> DataFrame:
    """Count each file's data lines by verdict, and flag empty and skipped files."""
    return decoded_df.groupBy("file_id", "refusal").agg(
        *exprs(
            "count_if(verdict NOT IN ('header', 'continued')) AS data_lines",
            "count_if(verdict = 'refused') AS refused_lines",
            "count_if(verdict = 'malformed') AS malformed_lines",
            "count_if(verdict = 'bad_value') AS bad_value_lines",
            "count_if(verdict = 'accepted') AS restored_rows",
            "count_if(verdict <> 'header' AND well_formed) AS well_formed_lines",
            "bool_and(text <=> '') AS is_empty",
            f"bool_and(line_no = {SKIPPED_FILE}) AS is_skipped",
        )
    )


def _has_unknown_column_expr(schema: StructType) -> str:
    known_columns = ", ".join(literal(name.lower()) for name in schema.names)
    return f"size(array_except({_HEADER_NAMES_EXPR}, array({known_columns}))) > 0"


class _ColumnDecoder:
    """Build the SQL expressions that locate, extract, cast and validate one target column."""

    def __init__(self, index: int, field: StructField, rules: TableRules):
        self.position = f"position_{index}"
        self._usual_position = index + 1
        self._column = field
        self._name = quoted(field.name)
        self._text = f"texts.{self._name}"
        self._default = rules.defaults.get(field.name)
        self._required = field.name in rules.not_null and field.name != rules.auto_id

    def locate(self, header_matches: str) -> str:
        lookup_expr = find_header_position("header", self._column.name)
        return f"IF({header_matches}, {self._usual_position}, {lookup_expr}) AS {self.position}"

    def extract(self) -> str:
        return f"{unquote_field(f'get(fields, {self.position} - 1)')} AS {self._name}"

    def convert(self, dates: DateReading) -> str:
        value = coerce_text(self._text, self._column.dataType, dates)
        if self._default is not None:
            default = f"CAST({literal(self._default)} AS {self._column.dataType.simpleString()})"
            value = f"IF({self._text} IS NULL, {default}, {value})"
        return f"{value} AS {self._name}"

    def failed(self) -> str:
        cast_failed = is_coercion_failure(
            self._text, f"row.{self._name}", self._column.dataType
        )
        return (
            f"{cast_failed} OR row.{self._name} IS NULL"
            if self._required
            else cast_failed
        )

    def complaint(self) -> str:
        error_struct = (
            f"struct({literal(self._column.name)} AS column_name, {self._text} AS field_text, "
            f"'{get_type_category(self._column.dataType)}' AS target_kind)"
        )
        return f"IF({self.failed()}, {error_struct}, NULL)"
