"""DuckDB reference queries for the plans in ``history``."""

_LATEST_RUNS = """(
    SELECT *, stock_date::DATE AS stock_day FROM stock_history
    QUALIFY stock_date = max(stock_date) OVER (PARTITION BY stock_day))"""

_STOCK_DAYS = """(
    SELECT stock_day, lag(stock_day) OVER (ORDER BY stock_day) AS previous_day
    FROM (SELECT DISTINCT stock_date::DATE AS stock_day FROM stock_history))"""

STOCK_DAILY_BALANCE = f"""
    SELECT stock_day, organization_id, warehouse_id, customer_id, sku, count(*) AS line_count,
           count(DISTINCT pallet_id) AS pallet_labels, sum(qty_pallet)::DECIMAL(28,3) AS qty_pallet,
           sum(qty_each) AS qty_each
    FROM {_LATEST_RUNS} GROUP BY 1, 2, 3, 4, 5
"""

STOCK_DAY_CHANGES = f"""
    WITH lines AS (
        SELECT stock_day AS day, sortir_id, sortir_line_id,
               sum(coalesce(qty_pallet, 0))::DECIMAL(28,3) AS qty
        FROM {_LATEST_RUNS} WHERE sortir_id IS NOT NULL AND sortir_line_id IS NOT NULL
        GROUP BY 1, 2, 3),
    earlier AS (SELECT * FROM lines JOIN {_STOCK_DAYS} ON day = previous_day),
    later AS (SELECT * FROM lines JOIN {_STOCK_DAYS} ON day = stock_day WHERE previous_day IS NOT NULL)
    SELECT stock_day, sortir_id, sortir_line_id,
           CASE WHEN earlier.qty IS NULL THEN 'arrived' WHEN later.qty IS NULL THEN 'left'
                ELSE 'changed' END AS movement,
           earlier.qty AS qty_before, later.qty AS qty_after
    FROM earlier FULL JOIN later USING (stock_day, sortir_id, sortir_line_id)
    WHERE earlier.qty IS DISTINCT FROM later.qty
"""

STOCK_DWELL_SPELLS = f"""
    WITH present AS (
        SELECT *, coalesce(lag(stock_day) OVER pallet <> previous_day, true) AS starts
        FROM (SELECT DISTINCT warehouse_id, pallet_id, stock_date::DATE AS stock_day
              FROM stock_history WHERE pallet_id IS NOT NULL) JOIN {_STOCK_DAYS} USING (stock_day)
        WINDOW pallet AS (PARTITION BY warehouse_id, pallet_id ORDER BY stock_day)),
    spells AS (
        SELECT *, max(if(starts, stock_day, NULL)) OVER (
            PARTITION BY warehouse_id, pallet_id ORDER BY stock_day) AS first_day
        FROM present)
    SELECT warehouse_id, pallet_id, first_day, max(stock_day) AS last_day,
           count(*)::INT AS recorded_days, (last_day - first_day + 1)::INT AS calendar_days,
           last_day = (SELECT max(stock_date)::DATE FROM stock_history) AS still_open
    FROM spells GROUP BY 1, 2, 3
"""

STOCK_HISTORY_RUN_AUDIT = f"""
    SELECT day AS stock_day, count(DISTINCT h.stock_date) AS runs, count(h.id) AS row_count,
           count(h.id) - count(kept.id) AS surplus_rows,
           CASE runs WHEN 0 THEN 'missed' WHEN 1 THEN 'ok' ELSE 'rerun' END AS verdict
    FROM (SELECT unnest(generate_series(min(stock_date)::DATE, max(stock_date)::DATE,
                                        INTERVAL 1 DAY))::DATE AS day FROM stock_history)
    LEFT JOIN stock_history h ON h.stock_date::DATE = day
    LEFT JOIN {_LATEST_RUNS} kept ON kept.id = h.id
    GROUP BY day
"""

STOCK_HISTORY_DROP_RERUNS = f"""
    SELECT id, stock_date, sortir_id, sortir_line_id, sku, qty_each FROM {_LATEST_RUNS}
"""
