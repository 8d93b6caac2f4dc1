WITH seen AS (
    SELECT upper(symbol) AS symbol, dt, trade_id FROM landed_trades
    WHERE upper(symbol) IN (SELECT symbol FROM pair_coins)
), fresh AS (
    SELECT symbol, trade_id, min(dt) AS dt
    FROM seen ANTI JOIN (SELECT upper(symbol) AS symbol, trade_id FROM raw_trades) USING (symbol, trade_id)
    WHERE trade_id IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt FROM landed_trades
)
SELECT symbol, dt AS run_date,
    CASE WHEN dt NOT IN (SELECT dt FROM seen) THEN 'skipped' WHEN landed IS NULL THEN 'empty'
        WHEN appended IS NULL THEN 'current' ELSE 'loaded' END AS status,
    coalesce(landed, 0) AS landed_rows, coalesce(nameless, 0) AS unidentified_rows,
    coalesce(appended, 0) AS rows_loaded
FROM (SELECT symbol, dt FROM pair_coins, runs)
LEFT JOIN (
    SELECT symbol, dt, count(*) AS landed, count(*) - count(trade_id) AS nameless FROM seen GROUP BY ALL
) USING (symbol, dt)
LEFT JOIN (SELECT symbol, dt, count(*) AS appended FROM fresh GROUP BY ALL) USING (symbol, dt)
