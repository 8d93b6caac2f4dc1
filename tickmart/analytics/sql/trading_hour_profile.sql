-- uses: dedup_trades
SELECT *, volume_usd / sum(volume_usd) OVER (PARTITION BY symbol) AS volume_share
FROM (
    SELECT symbol, dayofweek(trade_time)::INT AS day_of_week, hour(trade_time)::INT AS hour,
        isodow(trade_time) > 5 AS is_weekend, count(*) AS trade_count,
        count(DISTINCT trade_date)::INT AS active_days, sum(notional_usd) AS volume_usd
    FROM dedup_trades
    GROUP BY ALL
)
