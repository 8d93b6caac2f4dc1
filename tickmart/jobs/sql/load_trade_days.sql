WITH pair_days AS (
    SELECT pair, unnest((SELECT list(DISTINCT dt) FROM landed_trades)) AS day
    FROM (SELECT DISTINCT upper(symbol) AS pair FROM landed_trades WHERE symbol IS NOT NULL)
), counted AS (
    SELECT *,
        (SELECT count(*) FROM landed_trades WHERE upper(symbol) = pair AND dt = day) AS landed_rows,
        EXISTS (FROM raw_trades WHERE symbol = pair AND trade_time_utc[:10] = day::VARCHAR)
            AS present
    FROM pair_days
)
SELECT pair AS symbol, day AS dt,
    CASE WHEN present THEN 'skipped' WHEN landed_rows = 0 THEN 'empty' ELSE 'loaded' END AS status,
    landed_rows, if(present, 0, landed_rows) AS rows_loaded
FROM counted
