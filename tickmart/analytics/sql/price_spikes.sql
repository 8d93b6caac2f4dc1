-- uses: dedup_trades
SELECT symbol, trade_id, trade_time, price, median(price) OVER earlier AS reference_price,
    price / reference_price AS price_ratio
FROM dedup_trades
WINDOW earlier AS (
    PARTITION BY symbol ORDER BY trade_time, trade_id ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER earlier >= 5 AND price_ratio NOT BETWEEN 0.8 AND 1.25
