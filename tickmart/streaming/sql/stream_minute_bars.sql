-- uses: received_ticks
SELECT symbol, date_trunc('minute', trade_time) AS bar_start,
    first(price ORDER BY trade_time, trade_id) AS open_price,
    max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY trade_time, trade_id) AS close_price,
    sum(quote_qty) AS volume_usd, count(*) AS trade_count,
    sum(quote_qty) / nullif(sum(quantity), 0) AS vwap
FROM (
    SELECT * FROM received_ticks WHERE price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY received_at, message_id) = 1
)
GROUP BY ALL
