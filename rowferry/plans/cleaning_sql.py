"""DuckDB reference queries for the plans in ``cleaning``."""

from rowferry.plans.text_sql import (
    BACKUP_TIME_FORMAT,
    COLUMNS,
    normalize_date_sql,
    is_text_column,
    record,
)

CSV_ENCODE_ROWS = (
    f"SELECT {record(COLUMNS['stock_history'])} AS record FROM stock_history"
)

FORMAT_TIMESTAMPS = f"""
    SELECT * REPLACE (strftime(created_at, {BACKUP_TIME_FORMAT}) AS created_at,
                      strftime(last_login, {BACKUP_TIME_FORMAT}) AS last_login)
    FROM app_users
"""

_EMPTY_TO_NULL_EXPRS = (
    f"nullif({name}, '') AS {name}"
    for name in COLUMNS["inbound_lines"]
    if is_text_column(name)
)

EMPTY_TO_NULL = (
    f"SELECT * REPLACE ({', '.join(_EMPTY_TO_NULL_EXPRS)}) FROM inbound_lines"
)

NORMALIZE_DATES = f"""
    SELECT sortir_id, sortir_line_id, expiry_text, {normalize_date_sql("expiry_text")} AS cleaned_utc,
           {normalize_date_sql("expiry_text", 7 * 60)} AS cleaned_local
    FROM inbound_lines
"""
