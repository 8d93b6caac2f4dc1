WITH expected AS (
    SELECT symbol,
        unnest((SELECT generate_series(min(dt), max(dt), INTERVAL 1 DAY) FROM landed_trades))::DATE
            AS dt
    FROM pair_coins
)
SELECT expected.symbol, expected.dt, count(flush_hour) AS landed_rows,
    count(DISTINCT flush_hour)::INT AS hours_present, landed_rows > 0 AS has_data,
    max(count(flush_hour)) OVER (PARTITION BY expected.dt) > 0 AS load_ready
FROM expected
LEFT JOIN landed_trades AS tick ON upper(tick.symbol) = expected.symbol AND tick.dt = expected.dt
GROUP BY expected.symbol, expected.dt
