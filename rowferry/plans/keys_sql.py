"""DuckDB reference queries for the plans in ``keys``."""

from string import ascii_lowercase, ascii_uppercase


def _ascii_lower_sql(column: str) -> str:
    return f"translate({column}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _unique_index_check_sql(table: str, *columns: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
               coalesce(sum(n) FILTER (has_null), 0)::BIGINT AS null_key_rows,
               count(*) FILTER (n > 1 AND NOT has_null) AS broken_keys,
               coalesce(sum(n - 1) FILTER (NOT has_null), 0)::BIGINT AS surplus_rows,
               broken_keys = 0 AS can_create
        FROM (SELECT {", ".join(map(_ascii_lower_sql, columns))},
                     ({" || ".join(columns)}) IS NULL AS has_null, count(*) AS n
              FROM {table} GROUP BY ALL)
    """


UNIQUE_KEY_CHECK = """
    SELECT sortir_id, sortir_line_id, count(*) AS row_count, count(DISTINCT l) AS distinct_rows,
           CASE WHEN sortir_id IS NULL OR sortir_line_id IS NULL THEN 'null_key'
                WHEN distinct_rows = 1 THEN 'repeated_row' ELSE 'conflict' END AS problem
    FROM inbound_lines l GROUP BY 1, 2
    HAVING row_count > 1 OR problem = 'null_key'
"""

UNIQUE_INDEX_CHECK = "UNION ALL".join(
    [
        _unique_index_check_sql("sku_master", "organization_id", "customer_id", "sku"),
        _unique_index_check_sql(
            "sku_warehouse", "organization_id", "customer_id", "sku", "warehouse_id"
        ),
        _unique_index_check_sql(
            "pack_details", "organization_id", "customer_id", "pack_id", "pack_uom"
        ),
    ]
)

SYNC_UNIQUE_CONFLICTS = f"""
    WITH accounts AS (
        SELECT *, true AS incoming FROM app_users ANTI JOIN users_replica USING (id)
        UNION ALL SELECT *, false FROM users_replica),
    entries AS (
        SELECT id, incoming, unnest(['username', 'email']) AS index_column,
               unnest([{_ascii_lower_sql("username")}, {_ascii_lower_sql("email")}]) AS key_value
        FROM accounts)
    SELECT index_column, key_value, count(*) FILTER (NOT incoming) AS target_rows,
           count(*) FILTER (incoming) AS incoming_rows,
           min(id) FILTER (incoming) AS first_incoming_id
    FROM entries WHERE key_value IS NOT NULL
    GROUP BY 1, 2 HAVING bool_or(incoming) AND count(*) > 1
"""

ASSIGN_IDS = """
    SELECT (SELECT coalesce(max(id), 0) FROM stock_history) + row_number() OVER (
               ORDER BY add_time NULLS LAST, sortir_id NULLS LAST, sortir_line_id NULLS LAST) AS id,
           add_time, sortir_id, sortir_line_id
    FROM inbound_lines
"""
