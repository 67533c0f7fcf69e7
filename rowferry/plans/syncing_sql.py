"""DuckDB reference queries for the plans in ``syncing``."""

_NEW_ACCOUNTS = "SELECT * FROM app_users ANTI JOIN users_replica USING (id)"

_NEW_LINES = """
    SELECT * FROM inbound_lines ANTI JOIN inbound_replica USING (sortir_id, sortir_line_id)
    WHERE sortir_id IS NOT NULL AND sortir_line_id IS NOT NULL
"""


def _new_posts_sql(
    equals: str = "IS NOT DISTINCT FROM", title: str = "{}.title"
) -> str:
    return f"""
        SELECT * FROM posts s WHERE NOT EXISTS (
            SELECT 1 FROM posts_replica t
            WHERE s.user_id {equals} t.user_id AND s.created_at {equals} t.created_at
              AND {title.format("s")} {equals} {title.format("t")})
    """


_REPLICA_COUNTS = f"""
    SELECT 'app_users' AS table_name, (SELECT count(*) FROM app_users) AS source_rows,
           (SELECT count(*) FROM users_replica) AS target_rows, count(*) AS missing_rows
    FROM ({_NEW_ACCOUNTS})
    UNION ALL
    SELECT 'inbound_lines', (SELECT count(*) FROM inbound_lines),
           (SELECT count(*) FROM inbound_replica), count(*)
    FROM ({_NEW_LINES})
    UNION ALL
    SELECT 'posts', (SELECT count(*) FROM posts), (SELECT count(*) FROM posts_replica), count(*)
    FROM ({_new_posts_sql()})
"""

SYNC_TABLE = f"SELECT * FROM users_replica UNION ALL {_NEW_ACCOUNTS}"

SYNC_BY_KEY = """
    SELECT * FROM posts ANTI JOIN posts_replica USING (user_id, created_at)
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
"""

SYNC_COMPOSITE_KEY = f"SELECT * FROM inbound_replica UNION ALL {_NEW_LINES}"

SYNC_BY_ROW = f"SELECT * FROM posts_replica UNION ALL {_new_posts_sql()}"

SYNC_BY_ROW_STRICT_NULLS = _new_posts_sql(equals="=")

SYNC_BY_ROW_COLLATED = _new_posts_sql(title="lower(strip_accents({}.title))")

SYNC_FIRST_LOAD = "SELECT * FROM sku_master"

SYNC_RESUME = (
    "SELECT id, warehouse_id, sku, qty_each, stock_date, note_text FROM stock_history"
)

SYNC_REPORT = f"""
    SELECT *, ceil(missing_rows / 1000)::BIGINT AS batches, missing_rows = 0 AS up_to_date
    FROM ({_REPLICA_COUNTS})
"""

SYNC_ALL_TABLES = f"""
    SELECT table_name, if(table_name = 'posts', 'row', 'key') AS strategy, false AS created,
           missing_rows AS inserted_rows, target_rows + missing_rows AS target_rows
    FROM ({_REPLICA_COUNTS})
    UNION ALL SELECT 'stock_history', 'key', true, count(*), count(*) FROM stock_history
    UNION ALL SELECT 'sku_master', 'row', true, count(*), count(*) FROM sku_master
    UNION ALL SELECT 'sku_warehouse', 'row', true, count(*), count(*) FROM sku_warehouse
    UNION ALL SELECT 'pack_details', 'row', true, count(*), count(*) FROM pack_details
"""

SYNC_FIRST_LOAD_RESUME = "SELECT * FROM inbound_lines"
