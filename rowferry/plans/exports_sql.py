"""DuckDB reference queries for the plans in ``exports``."""

from rowferry.plans.cleaning_sql import EMPTY_TO_NULL
from rowferry.plans.extracts_sql import RECENT_ROWS
from rowferry.plans.text_sql import COLUMNS, record


def _size_aggregates_sql(columns: list[str]) -> str:
    data_bytes = f"coalesce(sum(strlen({record(columns)}) + 1), 0)::BIGINT"
    return f"count(*) AS records, {data_bytes} AS data_bytes"


CSV_EXPORT = f"""
    SELECT {record(COLUMNS["app_users"])} AS record, '{",".join(COLUMNS["app_users"])}' AS header
    FROM app_users WHERE active = 1
"""

ORDERED_EXPORT = f"""
    SELECT row_number() OVER (
               ORDER BY signed_up DESC, id, created_at NULLS FIRST, title NULLS FIRST) AS record_no,
           {record(["id", "name", "email", "title", "created_at"])} AS record
    FROM (SELECT id, name, email, created_at AS signed_up FROM app_users) JOIN posts ON id = user_id
    WHERE signed_up >= '2024-01-01'
"""

RECENT_ROWS_EXPORT = f"""
    SELECT id, {record(["id", "username", "email", "last_login"])} AS record FROM ({RECENT_ROWS})
"""

BACKUP_ALL_TABLES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{','.join(columns)}' AS header, {_size_aggregates_sql(columns)} FROM {table}"
    for table, columns in COLUMNS.items()
)

CSV_EXPORT_RESUME = f"""
    SELECT stock_date::DATE AS stock_day,
           {_size_aggregates_sql(["id", "warehouse_id", "sku", "qty_each", "stock_date", "note_text"])}
    FROM stock_history GROUP BY 1
"""

CSV_EXPORT_STREAM = f"""
    SELECT coalesce(strftime(created_at, '%Y-%m'), 'unknown') AS backup_month,
           {record(COLUMNS["posts"])} AS record
    FROM posts
"""

CSV_ROUND_TRIP = f"""
    SELECT * REPLACE (date_trunc('second', add_time) AS add_time,
                      date_trunc('second', edit_time) AS edit_time)
    FROM ({EMPTY_TO_NULL})
"""

CSV_ROUND_TRIP_TYPES = """
    SELECT nullif(organization_id, '') AS organization_id, nullif(customer_id, '') AS customer_id,
           nullif(sku, '') AS sku, nullif(active_flag, '') AS active_flag,
           nullif(descr, '') AS descr, nullif(spec_json, '') AS spec_json,
           nullif(label_image, ''::BLOB) AS label_image, unit_weight, listed_on
    FROM sku_master
"""

CSV_RESTORE_FILE_STREAM = """
    SELECT user_id, nullif(title, '') AS title, date_trunc('second', created_at) AS created_at
    FROM (FROM posts_replica UNION ALL FROM posts)
"""

STOCK_HISTORY_ARCHIVE = f"""
    SELECT id, strftime(stock_date, '%Y-%m') AS stock_month,
           if(stock_date < '2025-11-01', 'archive', 'table') AS place,
           if(place = 'archive', {record(COLUMNS["stock_history"])}, NULL) AS record
    FROM stock_history
"""
