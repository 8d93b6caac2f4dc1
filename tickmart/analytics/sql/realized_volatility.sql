-- uses: dedup_trades
WITH slots AS (
    SELECT symbol, trade_date, time_bucket(INTERVAL 5 MINUTE, trade_time) AS slot,
        last(price ORDER BY trade_time, trade_id) AS price
    FROM dedup_trades
    GROUP BY ALL
)
SELECT symbol, trade_date, count(*)::INT AS slot_count,
    sqrt(sum(ln(price / previous) ** 2)) AS realized_volatility
FROM (
    SELECT *, lag(price) OVER (PARTITION BY symbol, trade_date ORDER BY slot) AS previous FROM slots
)
GROUP BY ALL
