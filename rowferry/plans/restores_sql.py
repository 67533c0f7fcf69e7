"""DuckDB reference queries for the plans in ``restores``."""

from rowferry.plans.exports_sql import CSV_ROUND_TRIP
from rowferry.plans.text_sql import (
    BACKUP_TIME_FORMAT,
    COLUMNS,
    NUMBER_TYPES,
    TIME_COLUMNS,
    normalize_date_sql,
    strip_padding_sql,
)

_BACKUP_LINES = "SELECT file_id, line_no, line_text FROM backup_lines"

_FILE_LINES = f"""
    SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line_text
    FROM (SELECT file_id, string_split({strip_padding_sql("content")}, chr(10)) AS lines FROM backup_files)
"""

_MULTILINE_RECORDS = """
    SELECT file_id, line_no, line_text FROM backup_lines WHERE line_no = 1
    UNION ALL
    SELECT file_id, min(line_no), string_agg(line_text, chr(10) ORDER BY line_no)
    FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY file_id ORDER BY line_no) AS record
          FROM (SELECT *, len(regexp_extract_all(line_text, '"')) AS quotes,
                       (sum(quotes) OVER (PARTITION BY file_id ORDER BY line_no) - quotes) % 2 = 0
                           AS starts
                FROM backup_lines WHERE line_no > 1))
    GROUP BY file_id, record
"""


def _parse_ctes(lines_sql: str) -> str:
    """Build the CSV parsing CTEs: ``headers``, ``parsed`` (data lines) and ``fields``."""
    return rf"""
        WITH lines AS ({lines_sql}),
        headers AS (
            SELECT file_id, line_text AS header_text,
                   [lower(replace({strip_padding_sql("name")}, '"', ''))
                    FOR name IN string_split(line_text, ',')] AS names
            FROM lines WHERE line_no = 1),
        parsed AS (
            SELECT *, regexp_extract_all(',' || regexp_replace(line_text, '\r$', ''),
                                         ',((?:"[^"]*"?|[^",])*)', 1) AS raw
            FROM lines LEFT JOIN headers USING (file_id) WHERE line_no > 1),
        fields AS (
            SELECT file_id, line_no, ordinal, names[ordinal] AS column_name,
                   replace(regexp_replace(raw[ordinal], '"((?:[^"]|"")*)"?', '\1', 'g'), '""', '"')
                       AS field_text
            FROM (SELECT *, generate_subscripts(raw, 1)::INT AS ordinal
                  FROM parsed WHERE names IS NOT NULL))
    """


def _cast_field_sql(column: str) -> str:
    """Return SQL that casts a field's ``cleaned`` text to the column's type, or null on failure."""
    if column in TIME_COLUMNS:
        format_check = r"regexp_full_match(cleaned, '\d{4}(-\d\d){2} \d\d(:\d\d){2}')"
        format_check += " AND cleaned > '0001'"
        return f"if({format_check}, try_strptime(cleaned, {BACKUP_TIME_FORMAT}), NULL)"
    if column not in NUMBER_TYPES:
        return "cleaned"
    fraction_pattern = r"(\.\d+)?" if "DECIMAL" in NUMBER_TYPES[column] else ""
    format_check = rf"regexp_full_match(cleaned, ' *[+-]?\d+{fraction_pattern} *')"
    return f"if({format_check}, try_cast(cleaned AS {NUMBER_TYPES[column]}), NULL)"


def _decode_ctes(lines_sql: str, table: str) -> str:
    """Extend the parsing CTEs with ``checked`` (fields), ``judged`` (lines) and ``accepted`` (rows)."""
    columns = COLUMNS[table]
    cast_failure_cases = " ".join(
        f"WHEN '{name}' THEN {_cast_field_sql(name)} IS NULL" for name in columns
    )
    pivot_exprs = (
        f"max(if(column_name = '{name}', {_cast_field_sql(name)}, NULL)) AS {name}"
        for name in columns
    )
    return f"""{_parse_ctes(lines_sql)},
        checked AS (
            SELECT *, cleaned IS NOT NULL AND CASE column_name {cast_failure_cases} END AS failed
            FROM (SELECT *, CASE WHEN column_name IN {TIME_COLUMNS}
                                 THEN {normalize_date_sql("field_text")}
                                 ELSE nullif(field_text, '') END AS cleaned
                  FROM fields)),
        judged AS (
            SELECT *, CASE
                WHEN len(list_intersect(names, {columns})) IS DISTINCT FROM coalesce(len(names), -1)
                    THEN 'refused'
                WHEN len(raw) <> len(names) THEN 'malformed'
                WHEN any_failed THEN 'bad_value' ELSE 'accepted' END AS verdict
            FROM parsed LEFT JOIN (
                SELECT file_id, line_no, bool_or(failed) AS any_failed, {", ".join(pivot_exprs)}
                FROM checked GROUP BY 1, 2) USING (file_id, line_no)),
        accepted AS (
            SELECT file_id, line_no, {", ".join(columns)} FROM judged WHERE verdict = 'accepted')
    """


_ACCOUNT_CTES = _decode_ctes(_FILE_LINES, "app_users")
_INBOUND_CTES = _decode_ctes(_BACKUP_LINES, "inbound_lines")

CSV_HEADER_CHECK = f"""{_parse_ctes(_FILE_LINES)}
    SELECT file_id, array_to_string(names, ',') AS header_names, data_lines,
           coalesce(array_to_string(
               [name FOR name IN {COLUMNS["app_users"]} IF NOT list_contains(names, name)], ','),
               '')
               AS absent_columns,
           CASE WHEN header_text = '' THEN 'empty'
                WHEN NOT list_has_all({COLUMNS["app_users"]}, names) THEN 'unknown_column'
                WHEN list_unique(names) < len(names) THEN 'repeated_column'
                WHEN data_lines = 0 THEN 'no_data' ELSE 'ok' END AS verdict
    FROM headers JOIN (SELECT file_id, count(*) - 1 AS data_lines FROM lines GROUP BY 1)
        USING (file_id)
"""

CSV_PARSE_LINES = f"{_parse_ctes(_BACKUP_LINES)} SELECT * FROM fields"

CSV_DROP_MALFORMED = f"""{_parse_ctes(_BACKUP_LINES)}
    SELECT file_id, line_no, line_text FROM parsed WHERE len(raw) = len(names)
"""

CSV_MALFORMED_LINES = f"""{_parse_ctes(_BACKUP_LINES)}
    SELECT file_id, line_no, len(raw)::INT AS found_fields, len(names)::INT AS expected_fields,
           line_text
    FROM parsed WHERE len(raw) <> len(names)
"""

COERCE_TO_TARGET = f"{_INBOUND_CTES} SELECT * FROM accepted"

RESTORE_TYPE_ERRORS = f"""{_INBOUND_CTES}
    SELECT file_id, line_no, column_name, field_text,
           CASE WHEN column_name IN {TIME_COLUMNS} THEN 'timestamp'
                WHEN column_name = 'qty' THEN 'decimal' ELSE 'integer' END AS target_kind
    FROM checked JOIN judged USING (file_id, line_no) WHERE failed AND verdict = 'bad_value'
"""

CSV_RESTORE_REPORT = f"""{_INBOUND_CTES}
    SELECT file_id, count(verdict) AS data_lines,
           count(*) FILTER (verdict = 'refused') AS refused_lines,
           count(*) FILTER (verdict = 'malformed') AS malformed_lines,
           count(*) FILTER (verdict = 'bad_value') AS bad_value_lines,
           count(*) FILTER (verdict = 'accepted') AS restored_rows
    FROM (SELECT DISTINCT file_id FROM lines) LEFT JOIN judged USING (file_id) GROUP BY 1
"""

BACKUP_COVERAGE = f"""{_ACCOUNT_CTES}
    SELECT live.id, count(DISTINCT file_id) AS backup_count, max(written_at) AS last_backup_at,
           CASE WHEN backup_count = 0 THEN 'never'
                WHEN live.last_login > last_backup_at THEN 'stale'
                ELSE 'covered' END AS coverage
    FROM app_users live LEFT JOIN accepted USING (id) LEFT JOIN backup_files USING (file_id)
    GROUP BY live.id, live.last_login
"""

CSV_RESTORE = f"{_ACCOUNT_CTES} SELECT * EXCLUDE (file_id, line_no) FROM accepted"

CSV_RESTORE_STRICT = f"""{_ACCOUNT_CTES}
    SELECT file_id, CASE WHEN count(verdict) = 0 THEN 'no_data'
                         WHEN NOT bool_or(len(raw) = len(names)) THEN 'no_valid_row'
                         WHEN bool_or(verdict = 'refused') THEN 'bad_header'
                         WHEN bool_or(verdict = 'bad_value') THEN 'bad_value'
                         ELSE 'restored' END AS outcome,
           if(outcome = 'restored', count(*) FILTER (verdict = 'accepted'), 0) AS inserted_rows
    FROM backup_files LEFT JOIN judged USING (file_id) GROUP BY 1
"""

CSV_RESTORE_MULTILINE = (
    f"{_decode_ctes(_MULTILINE_RECORDS, 'inbound_lines')} SELECT * FROM accepted"
)

CSV_RESTORE_STREAM = f"""{_INBOUND_CTES}
    SELECT * FROM inbound_replica UNION ALL SELECT * EXCLUDE (file_id, line_no) FROM accepted
"""

RESTORE_MISSING_ROWS = f"""{_INBOUND_CTES}
    SELECT * EXCLUDE (file_id, line_no), file_id, line_no
    FROM accepted ANTI JOIN inbound_replica USING (sortir_id, sortir_line_id)
    WHERE sortir_id IS NOT NULL AND sortir_line_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sortir_id, sortir_line_id ORDER BY file_id DESC, line_no DESC) = 1
"""

_LATEST_VALUE_EXPRS = ", ".join(
    f"last({name} ORDER BY written_at, file_id, line_no) "
    f"FILTER (list_contains(names, '{name}')) AS {name}"
    for name in COLUMNS["app_users"][1:]
)

RESTORE_POINT_IN_TIME = f"""{_ACCOUNT_CTES}
    SELECT id, {_LATEST_VALUE_EXPRS}
    FROM accepted JOIN headers USING (file_id) JOIN backup_files USING (file_id)
    WHERE id IS NOT NULL AND written_at <= '2025-11-01' GROUP BY id
"""

_FULL_BACKUP_RECORDS = rf"""
    WITH backup_lines AS (
        SELECT 1 AS file_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line_text
        FROM (SELECT string_split(
                         regexp_replace(string_agg(block_text, '' ORDER BY block_no), '\n$', ''),
                         chr(10)) AS parts
              FROM full_backup))
    {_MULTILINE_RECORDS}
"""
_FULL_BACKUP_CTES = _decode_ctes(_FULL_BACKUP_RECORDS, "inbound_lines")

CSV_RESTORE_LARGE_FILE = f"""{_FULL_BACKUP_CTES}
    SELECT * EXCLUDE (file_id, line_no) FROM accepted
    UNION ALL BY NAME
    SELECT verdict AS reason, line_no, len(raw)::INT AS found_fields
    FROM judged WHERE verdict IN ('malformed', 'bad_value')
"""

BACKUP_VERIFY = f"""{_FULL_BACKUP_CTES},
    counted AS (
        SELECT * EXCLUDE (is_source), count(*) FILTER (is_source) AS in_source,
               count(*) FILTER (NOT is_source) AS in_backup
        FROM (SELECT *, true AS is_source FROM ({CSV_ROUND_TRIP})
              UNION ALL SELECT * EXCLUDE (file_id, line_no), false FROM accepted)
        GROUP BY ALL)
    SELECT sortir_id, sortir_line_id, NULL::BIGINT AS line_no,
           CASE WHEN sum(in_backup) = 0 THEN 'missing' WHEN sum(in_source) = 0 THEN 'extra'
                WHEN min(in_source * in_backup) = 0 THEN 'changed' ELSE 'miscounted' END AS finding,
           sum(in_source)::BIGINT AS source_rows, sum(in_backup)::BIGINT AS backup_rows
    FROM counted GROUP BY 1, 2 HAVING bool_or(in_source <> in_backup)
    UNION ALL BY NAME
    SELECT line_no, verdict AS finding FROM judged WHERE verdict IN ('malformed', 'bad_value')
"""
