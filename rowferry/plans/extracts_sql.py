"""DuckDB reference queries for the plans in ``extracts``."""

TABLE_SCAN = "SELECT * FROM inbound_lines"

QUERY_SOURCE = """
    SELECT warehouse_id, customer_id, count(*) AS line_count, sum(qty)::DECIMAL(28,3) AS qty_pallet
    FROM inbound_lines GROUP BY ALL
"""

FILTER_PROJECT = "SELECT id, username, email FROM app_users WHERE active = 1"

JOIN_EXTRACT = """
    SELECT id, name, email, title, posts.created_at
    FROM app_users JOIN posts ON id = user_id
    WHERE app_users.created_at >= '2024-01-01'
"""

ROW_COUNT = f"SELECT count(*) AS row_count FROM ({JOIN_EXTRACT})"

LIMIT_ROWS = "SELECT * FROM stock_history ORDER BY id LIMIT 1000"

RECENT_ROWS = """
    SELECT id, username, email, last_login FROM app_users WHERE last_login > '2025-10-26 02:00:00'
"""

PAGE_ROWS = """
    SELECT id, row_number() OVER (ORDER BY stock_date DESC, sku, id) AS row_no,
           stock_date, sku, qty_each
    FROM stock_history
    QUALIFY (row_no - 1) // 1000 = count(*) OVER () // 2000
"""
