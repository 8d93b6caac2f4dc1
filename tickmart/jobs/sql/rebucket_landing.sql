SELECT pair AS symbol, traded::DATE AS dt, hour(traded)::INT AS hour, count(*) AS row_count,
    count(*) FILTER (flushed != traded::DATE OR flush_hour != hour(traded)) AS moved_rows,
    count(*) FILTER (flushed != traded::DATE) AS moved_day_rows
FROM (
    SELECT upper(symbol) AS pair, epoch_ms(trade_time_ms) AS traded, dt AS flushed, flush_hour
    FROM landed_trades
    WHERE symbol IS NOT NULL
        AND trade_time_ms BETWEEN 0 AND epoch_ms(TIMESTAMP '9999-12-31 23:59:59.999')
)
GROUP BY ALL
