-- uses: stream_ingest_trades
SELECT symbol, dt AS trade_date,
    first(price ORDER BY trade_time_ms // 1000, trade_id) AS open_price,
    max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY trade_time_ms // 1000, trade_id) AS close_price,
    sum(quote_qty) FILTER (isfinite(quote_qty)) AS volume_usd, count(*) AS trade_count,
    sum(quote_qty) / nullif(sum(quantity), 0) AS vwap
FROM stream_ingest_trades
WHERE price > 0
GROUP BY ALL
