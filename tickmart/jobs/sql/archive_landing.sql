SELECT dt, upper(symbol) AS symbol, if(dt <= DATE '2024-06-01' - 90, 'archive', 'landing') AS tier,
    count(*) AS row_count, count(DISTINCT flush_hour)::INT AS hour_count,
    count(DISTINCT trade_id) AS trade_count,
    min(trade_time_ms) AS first_time_ms, max(trade_time_ms) AS last_time_ms
FROM landed_trades
GROUP BY 1, 2
