-- uses: dedup_trades
SELECT symbol, trade_id, trade_time, price, count(*) OVER span AS trades_24h,
    sum(notional_usd) OVER span AS volume_24h_usd,
    volume_24h_usd / sum(quantity) OVER span AS vwap_24h
FROM dedup_trades
WINDOW span AS (PARTITION BY symbol ORDER BY epoch_ms(trade_time) RANGE 86399999 PRECEDING)
