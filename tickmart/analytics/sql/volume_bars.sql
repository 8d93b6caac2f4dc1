-- uses: dedup_trades
SELECT symbol, (ifnull(traded, 0) // 50000)::BIGINT AS bar_no,
    min(trade_time) AS first_time, max(trade_time) AS last_time,
    first(price ORDER BY trade_time, trade_id) AS open_price,
    max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY trade_time, trade_id) AS close_price,
    sum(notional_usd) AS volume_usd, count(*) AS trade_count
FROM (
    SELECT *, sum(floor(notional_usd)::HUGEINT) OVER (
        PARTITION BY symbol ORDER BY trade_time, trade_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS traded
    FROM dedup_trades
)
GROUP BY ALL
