"""DuckDB reference queries for the plans in ``profiles``."""

from rowferry.plans.text_sql import (
    COLUMNS,
    NUMBER_TYPES,
    TIME_COLUMNS,
    blank,
    is_text_column,
    record,
)


def _json_length_sql(table: str) -> str:
    """Build SQL for a row's JSON length in UTF-16 code units, summing keys, values and escapes."""

    def value_length_sql(column: str) -> str:
        if column in TIME_COLUMNS:
            return f"if({column} IS NULL, NULL, 26)"
        if not is_text_column(column):
            return f"length({column}::VARCHAR)"
        two_unit_pattern = r"""'["\\\x08\f\n\r\t\x{10000}-\x{10FFFF}]'"""
        six_unit_pattern = r"'[\x00-\x07\x0B\x0E-\x1F]'"
        return (
            f"2 + length({column}) + len(regexp_extract_all({column}, {two_unit_pattern})) "
            f"+ 5 * len(regexp_extract_all({column}, {six_unit_pattern}))"
        )

    field_lengths = (
        f"{len(column) + 4} + coalesce({value_length_sql(column)}, 4)"
        for column in COLUMNS[table]
    )
    return f"(1 + {' + '.join(field_lengths)})"


def _record_bytes_sql(table: str) -> str:
    return f"(strlen({record(COLUMNS[table])}) + 1)"


def _column_fit_sql(table: str, column: str) -> str:
    size_expr = column
    bounds = "-2147483648 AND 2147483647"
    if is_text_column(column):
        size_expr = f"length({column})"
        bounds = "0 AND 255"
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name,
               '{"VARCHAR(255)" if is_text_column(column) else "INT"}' AS target_type,
               max({size_expr})::BIGINT AS largest,
               count(*) FILTER ({size_expr} NOT BETWEEN {bounds}) AS unfit_values
        FROM {table}
    """


def _round_trip_losses_sql(table: str, column: str) -> str:
    has_subseconds = (
        f"{column} <> date_trunc('second', {column})"
        if column in TIME_COLUMNS
        else "false"
    )
    return rf"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS filled_values,
               count(*) FILTER ({column}::VARCHAR = '') AS emptied_values,
               count(*) FILTER ({has_subseconds}) AS cut_fractions,
               count(*) FILTER (regexp_matches({column}::VARCHAR, '[\n\r]')) AS multiline_values
        FROM {table}
    """


EXPORT_ESTIMATE = f"""
    WITH sizes AS (
        SELECT (SELECT count(*) FROM app_users) AS total_rows, count(*) AS n,
               sum({_json_length_sql("app_users")}) AS width
        FROM (SELECT * FROM app_users ORDER BY id LIMIT 100))
    SELECT total_rows, width / n AS mean_json_length,
           ((3 * total_rows * width + n) // (2 * n))::BIGINT AS estimated_bytes,
           CASE WHEN total_rows < 1e5 THEN 80000 WHEN total_rows < 1e6 THEN 60000
                WHEN total_rows < 1e7 THEN 40000 ELSE 20000 END AS rows_per_second,
           total_rows / rows_per_second AS estimated_seconds,
           round(estimated_bytes / 1048576) > 1000 AS is_large
    FROM sizes WHERE n > 0
"""

EXPORT_SIZE_APPROX = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, count(*) AS total_rows,
           coalesce(sum({_record_bytes_sql(table)}), 0)::BIGINT AS estimated_bytes
    FROM {table}
    """ for table in ("inbound_lines", "stock_history", "app_users", "posts"))

EXPORT_SIZE_MODEL = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, count(*) AS training_rows, slope, intercept,
           sqrt(avg((y - intercept - slope * x) ** 2)) AS model_rmse,
           sqrt(avg((y - 1.5 * x) ** 2)) AS fixed_factor_rmse
    FROM (SELECT *, if(var_pop(x) OVER () = 0, 0, regr_slope(y, x) OVER ()) AS slope,
                 avg(y) OVER () - slope * avg(x) OVER () AS intercept
          FROM (SELECT {_json_length_sql(table)} AS x, {_record_bytes_sql(table)} AS y FROM {table}))
    GROUP BY slope, intercept
    """ for table in ("app_users", "posts"))

COLUMN_FIT_CHECK = "UNION ALL".join(
    _column_fit_sql(table, column)
    for table in ("inbound_lines", "stock_history")
    for column in COLUMNS[table]
    if is_text_column(column) or "INT" in NUMBER_TYPES.get(column, "")
)

CSV_ROUND_TRIP_LOSSES = "UNION ALL".join(
    _round_trip_losses_sql(table, column)
    for table in ("inbound_lines", "app_users")
    for column in COLUMNS[table]
)

DATE_FORMAT_CENSUS = rf"""
    WITH forms AS (
        SELECT customer_id, expiry_text AS t, CASE
                   WHEN {blank("t")} THEN 'blank'
                   WHEN regexp_full_match(t, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d') THEN 'datetime'
                   WHEN regexp_full_match(t, '\d{{4}}-\d\d-\d\d') THEN 'date'
                   WHEN t LIKE '%GMT%' AND t LIKE '%(%' THEN 'named_zone'
                   WHEN regexp_matches(t, '[TZ]') THEN 't_or_z'
                   WHEN regexp_matches(t, '^\d\d?[/-]\d\d?[/-]\d{{4}}') THEN 'numeric'
                   ELSE 'other' END AS date_form,
               try_cast(regexp_split_to_array(t, '[/-]')[1] AS INT) AS a,
               try_cast(regexp_split_to_array(t, '[/-]')[2] AS INT) AS b
        FROM inbound_lines WHERE expiry_text IS NOT NULL)
    SELECT customer_id, date_form, count(*) AS value_count, count(DISTINCT t) AS distinct_values,
           count(*) FILTER (date_form = 'numeric' AND a <> b AND a BETWEEN 1 AND 12
                            AND b BETWEEN 1 AND 12) AS ambiguous_values
    FROM forms GROUP BY 1, 2
"""
