-- uses: dedup_trades
SELECT symbol, bar_minutes, time_bucket(to_minutes(bar_minutes), trade_time) AS bar_start,
    first(price ORDER BY trade_time, trade_id) AS open_price,
    max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY trade_time, trade_id) AS close_price,
    sum(notional_usd) AS volume_usd, count(*) AS trade_count,
    sum(notional_usd) / sum(quantity) AS vwap
FROM (SELECT *, unnest([1, 15, 60]) AS bar_minutes FROM dedup_trades)
GROUP BY ALL
