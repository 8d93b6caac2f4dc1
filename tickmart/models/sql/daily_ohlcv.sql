-- uses: stage_trades
SELECT
    symbol, trade_date,
    first(price ORDER BY trade_time_utc NULLS FIRST, trade_id, price) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY trade_time_utc NULLS FIRST, trade_id, price) AS close_price,
    sum(quote_qty) AS volume_usd,
    count(*) AS trade_count,
    if(sum(quantity) != 0, sum(price * quantity) / sum(quantity), NULL) AS vwap
FROM stage_trades
GROUP BY ALL
