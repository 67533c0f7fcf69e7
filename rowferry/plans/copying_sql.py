"""DuckDB reference queries for the plans in ``copying``."""

COPY_STRUCTURE = """
    SELECT name AS column_name, (cid + 1)::INT AS ordinal,
           CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                     WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(type) END AS data_type,
           name = 'id' AS in_primary_key,
           list_position(['stock_date', 'warehouse_id'], name) AS index_ordinal,
           0::BIGINT AS target_rows
    FROM pragma_table_info('stock_history')
"""

COPY_DATA = "SELECT * FROM inbound_lines"

COPY_DATA_LIMITED = "SELECT * FROM app_users ORDER BY id LIMIT 1000"

COPY_TABLE = "SELECT * FROM stock_history"

COPY_ALL_OR_NOTHING = """
    WITH sizes AS (
        SELECT count(*) AS total,
               count(*) FILTER (sortir_id IS NOT NULL AND sortir_line_id IS NOT NULL
                                AND sku IS NOT NULL AND qty IS NOT NULL) AS complete
        FROM inbound_lines)
    SELECT 'all_rows' AS load_name, total AS offered_rows, total - complete AS violating_rows,
           total = complete AS committed, if(total = complete, total, 0) AS target_rows
    FROM sizes
    UNION ALL SELECT 'complete_rows', complete, 0, true, complete FROM sizes
"""

APPEND_ROWS = """
    SELECT * FROM users_replica
    UNION ALL SELECT id, name, NULL, email, 0, created_at, NULL FROM app_users
"""

QUERY_TO_TABLE = "SELECT * FROM app_users WHERE active = 1"

QUERY_APPEND_TO_TABLE = """
    SELECT * FROM posts_replica
    UNION ALL
    SELECT * FROM posts
    WHERE created_at >= '2025-10-01' AND user_id IN (SELECT id FROM app_users WHERE active = 1)
"""

COPY_RELATED_ROWS = """
    SELECT id, username, count(user_id) AS post_rows, max(posts.created_at) AS last_post_at
    FROM app_users LEFT JOIN posts ON id = user_id
    WHERE active = 1
    GROUP BY ALL
"""

RUN_COMMANDS = """
    SELECT step::INT AS step, (step IN (1, 5, 7, 10, 11))::INT AS exit_code,
           CASE WHEN step IN (3, 9) THEN (SELECT count(*) FROM app_users)
                WHEN step IN (6, 8) THEN (SELECT count(*) FROM posts)
                ELSE 0 END AS written_rows
    FROM range(1, 12) steps(step)
"""

COPY_WITH_CONSTRAINTS = """
    SELECT user_id, title,
           if(is_orphan, created_at, coalesce(created_at, TIMESTAMP '2025-11-25 02:00:00'))
               AS created_at,
           if(is_orphan, 'orphan', 'stored') AS outcome
    FROM (SELECT *, user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM app_users) AS is_orphan
          FROM posts)
"""
