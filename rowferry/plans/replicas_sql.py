"""DuckDB reference queries for the plans in ``replicas``."""

from rowferry.plans.text_sql import COLUMNS

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(s.{column} IS DISTINCT FROM t.{column}, '{column}', NULL)"
    for column in COLUMNS["app_users"][1:]
)

REPLICA_DIFF = f"""
    SELECT coalesce(s.id, t.id) AS id,
           CASE WHEN t.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'extra'
                ELSE 'changed' END AS difference,
           if(s.id = t.id, concat_ws(',', {_CHANGED_COLUMN_EXPRS}), NULL) AS changed_columns
    FROM app_users s FULL JOIN users_replica t ON s.id = t.id
    WHERE changed_columns IS DISTINCT FROM ''
"""


def _row_counts_sql(source: str, target: str) -> str:
    """Build SQL that counts the occurrences of each distinct row in the source and the target."""
    return f"""
        SELECT * EXCLUDE (side), count(*) FILTER (side = 's') AS source_rows,
               count(*) FILTER (side = 't') AS target_rows
        FROM (SELECT *, 's' AS side FROM {source} UNION ALL SELECT *, 't' FROM {target})
        GROUP BY ALL
    """


REPLICA_DIFF_KEYLESS = f"""
    SELECT *, CASE WHEN target_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'extra'
                   WHEN target_rows < source_rows THEN 'too_few' ELSE 'too_many' END AS difference
    FROM ({_row_counts_sql("posts", "posts_replica")}) WHERE source_rows <> target_rows
"""

REPLICA_CONTROL_TOTALS = f"""
    SELECT warehouse_id, add_time::DATE AS add_day,
           sum(c.source_rows)::BIGINT AS source_rows, sum(c.target_rows)::BIGINT AS target_rows,
           sum(coalesce(qty, 0) * c.source_rows)::DECIMAL(28,3) AS source_qty,
           sum(coalesce(qty, 0) * c.target_rows)::DECIMAL(28,3) AS target_qty,
           bool_and(c.source_rows = c.target_rows) AS same_rows
    FROM ({_row_counts_sql("inbound_lines", "inbound_replica")}) c GROUP BY 1, 2
"""

REPLICA_RANGE_NARROWING = f"""
    WITH ids AS (
        SELECT id, 's' AS side FROM app_users
        UNION ALL SELECT id, 't' FROM users_replica
        UNION ALL SELECT id, 'differs' FROM ({REPLICA_DIFF})),
    levels AS (
        SELECT *, unnest([1, 2, 3, 4, 5]) AS round_no,
               unnest([1048576, 65536, 4096, 256, 16])::BIGINT AS range_width
        FROM ids)
    SELECT round_no, id & -range_width AS range_start, range_width,
           count(*) FILTER (side = 's') AS source_rows, count(*) FILTER (side = 't') AS target_rows
    FROM levels GROUP BY 1, 2, 3 HAVING bool_or(side = 'differs')
"""

REPLICA_ORPHANS = """
    SELECT user_id, count(*) AS post_rows, max(created_at) AS last_post_at,
           user_id IN (SELECT id FROM app_users) AS fixed_by_sync
    FROM posts_replica
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users_replica)
    GROUP BY user_id
"""

REPLICA_UPSERT = f"""
    SELECT app_users.*, CASE difference WHEN 'missing' THEN 'inserted' WHEN 'changed' THEN 'updated'
                                        ELSE 'unchanged' END AS outcome
    FROM app_users LEFT JOIN ({REPLICA_DIFF}) USING (id)
    UNION ALL SELECT *, 'kept' FROM users_replica ANTI JOIN app_users USING (id)
"""
