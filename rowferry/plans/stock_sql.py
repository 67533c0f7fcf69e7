"""DuckDB reference queries for the plans in ``stock``."""

from rowferry.plans.syncing_sql import SYNC_COMPOSITE_KEY

_LINE_COLUMNS = "sortir_id, sortir_line_id, l.organization_id, l.warehouse_id, l.customer_id, l.sku, l.qty"
_PALLET_COLUMNS = "w.pack_id, p.customer_id AS pack_owner, p.qty AS units_per_pallet"
_ARTICLE_JOIN = "JOIN sku_master m USING (organization_id, customer_id, sku)"
_WAREHOUSE_JOIN = (
    "LEFT JOIN sku_warehouse w USING (organization_id, customer_id, sku, warehouse_id)"
)
_PACK_JOIN = """LEFT JOIN pack_details p
    ON p.organization_id = w.organization_id AND p.pack_id = w.pack_id AND p.pack_uom = 'PL'"""
_SITE_PREDICATE = "organization_id = 'ORG1' AND warehouse_id IN ('W0', 'W1')"
_SNAPSHOT_COLUMNS = """sortir_id, sortir_line_id, warehouse_id, customer_id, sku, pack_id AS packey,
    qty AS qty_pallet, qty_each"""


def _stock_sql(
    lines: str = "inbound_lines",
    scope: str = f"{_SITE_PREDICATE} AND pack_owner = 'C1'",
) -> str:
    return f"""(
        SELECT *, (qty::DECIMAL(28,3) * units_per_pallet)::DECIMAL(28,3) AS qty_each
        FROM (SELECT l.*, active_flag, {_PALLET_COLUMNS} FROM {lines} l {_ARTICLE_JOIN} {_WAREHOUSE_JOIN} {_PACK_JOIN})
        WHERE {scope})"""


STOCK_JOIN_SKU = (
    f"SELECT {_LINE_COLUMNS}, active_flag FROM inbound_lines l {_ARTICLE_JOIN}"
)

STOCK_JOIN_WAREHOUSE = (
    f"SELECT {_LINE_COLUMNS}, pack_id FROM inbound_lines l {_WAREHOUSE_JOIN}"
)

STOCK_JOIN_PACK = f"""
    SELECT w.organization_id, w.customer_id, sku, warehouse_id, {_PALLET_COLUMNS}
    FROM sku_warehouse w {_PACK_JOIN}
"""

STOCK_LINES_WITH_PACKS = f"""
    SELECT {_LINE_COLUMNS}, active_flag, {_PALLET_COLUMNS} FROM inbound_lines l {_ARTICLE_JOIN} {_WAREHOUSE_JOIN} {_PACK_JOIN}
"""

STOCK_SCOPE_FILTER = f"""
    SELECT * FROM ({STOCK_LINES_WITH_PACKS}) WHERE {_SITE_PREDICATE} AND pack_owner = 'C1'
"""

STOCK_PROJECTION = f"""
    SELECT organization_id, warehouse_id, sortir_id, sortir_line_id, customer_id, pallet_id, ean,
           qty AS qty_pallet, qty_each, pack_id AS packey, sku,
           TIMESTAMP '2025-11-24 02:00:00' AS stock_date, '00' AS status,
           NULL::TIMESTAMP AS stop_calculate_date, NULL::VARCHAR AS note_text,
           NULL::VARCHAR AS udf01, NULL::VARCHAR AS udf02, NULL::VARCHAR AS udf03,
           NULL::VARCHAR AS udf04, NULL::VARCHAR AS udf05, 100 AS current_version,
           2016 AS opr_seq_flag, 'UDFTIMER' AS add_who, TIMESTAMP '2025-11-25 02:00:00' AS add_time,
           NULL::VARCHAR AS edit_who, NULL::TIMESTAMP AS edit_time
    FROM {_stock_sql()}
"""

STOCK_SNAPSHOT_ACTIVE_ONLY = f"""
    SELECT {_SNAPSHOT_COLUMNS}, TIMESTAMP '2025-11-24 02:00:00' AS stock_date
    FROM {_stock_sql()} WHERE active_flag = 'Y'
"""

STOCK_SNAPSHOT_ALL_OWNERS = f"""
    SELECT organization_id, warehouse_id, customer_id, count(*) AS row_count,
           sum(qty)::DECIMAL(28,3) AS qty_pallet, sum(qty_each) AS qty_each
    FROM {_stock_sql(scope="pack_owner = customer_id")} GROUP BY 1, 2, 3
"""

STOCK_SNAPSHOT_REPLACE_DAY = f"""
    SELECT stock_date, count(*) AS row_count, sum(qty_each) AS qty_each
    FROM (SELECT stock_date, qty_each FROM stock_history WHERE stock_date::DATE <> '2025-11-23'
          UNION ALL SELECT TIMESTAMP '2025-11-23 09:00:00', qty_each FROM {_stock_sql()})
    GROUP BY 1
"""

STOCK_SNAPSHOT_BACKFILL = f"""
    SELECT {_SNAPSHOT_COLUMNS}, stock_date
    FROM {_stock_sql()}
    JOIN generate_series(TIMESTAMP '2025-11-01 02:00:00', TIMESTAMP '2025-11-23 02:00:00',
                         INTERVAL 1 DAY) days(stock_date) ON add_time <= stock_date + INTERVAL 1 DAY
    WHERE stock_date::DATE NOT IN (SELECT stock_date::DATE FROM stock_history)
"""

_LINES_BY_ARTICLE = f"""(
    SELECT organization_id, warehouse_id, customer_id, sku, count(*) AS line_count,
           sum(qty)::DECIMAL(28,3) AS qty_pallet
    FROM inbound_lines WHERE {_SITE_PREDICATE} GROUP BY ALL)"""

STOCK_SNAPSHOT_EXCLUSIONS = f"""
    SELECT l.warehouse_id, l.customer_id, l.sku,
           CASE WHEN count(m.sku) = 0 THEN 'no_sku' WHEN count(w.sku) = 0 THEN 'no_warehouse_row'
                WHEN count(p.pack_id) = 0 THEN 'no_pallet_pack'
                ELSE 'other_pack_owner' END AS reason,
           line_count, qty_pallet
    FROM {_LINES_BY_ARTICLE} l LEFT {_ARTICLE_JOIN} {_WAREHOUSE_JOIN} {_PACK_JOIN}
    GROUP BY 1, 2, 3, line_count, qty_pallet HAVING count(m.sku) FILTER (p.customer_id = 'C1') = 0
"""

STOCK_SNAPSHOT_OVERCOUNTS = f"""
    SELECT l.warehouse_id, l.customer_id, l.sku, count(*) AS copies, line_count,
           copies * line_count AS snapshot_rows, l.customer_id <> 'C1' AS foreign_customer
    FROM {_LINES_BY_ARTICLE} l {_ARTICLE_JOIN} {_WAREHOUSE_JOIN} {_PACK_JOIN}
    WHERE p.customer_id = 'C1'
    GROUP BY 1, 2, 3, line_count HAVING copies > 1 OR foreign_customer
"""

STOCK_SNAPSHOT_STREAM = f"""
    SELECT warehouse_id, customer_id, sku, count(*) AS row_count,
           sum(qty)::DECIMAL(28,3) AS qty_pallet, sum(qty_each) AS qty_each,
           max(add_time) AS last_add_time
    FROM {_stock_sql()} GROUP BY 1, 2, 3
"""

NIGHTLY_CLOSE = f"""
    SELECT warehouse_id, customer_id, sku, count(*) AS row_count, sum(qty_each) AS qty_each
    FROM {_stock_sql(lines=f"({SYNC_COMPOSITE_KEY})")} GROUP BY 1, 2, 3
"""
