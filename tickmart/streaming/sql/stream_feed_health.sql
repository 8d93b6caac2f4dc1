-- uses: normalize_trades
SELECT time_bucket(INTERVAL 5 MINUTE, received_at) AS interval_start, count(*) AS message_count,
    count(*) - count(trade_id) AS rejected_count, count(*) FILTER (lag_ms > 300000) AS late_count,
    max(lag_ms) AS max_lag_ms, count(DISTINCT upper(symbol)) AS pair_count
FROM (
    SELECT *, epoch_us(received_at) // 1000 - trade_time_ms AS lag_ms
    FROM trade_messages LEFT JOIN normalize_trades USING (message_id)
)
GROUP BY ALL
