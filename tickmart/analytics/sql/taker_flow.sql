-- uses: dedup_trades
SELECT symbol, date_trunc('hour', trade_time) AS hour_start, count(*) AS trade_count,
    ifnull(sum(notional_usd) FILTER (NOT is_buyer_maker), 0) AS buy_volume_usd,
    ifnull(sum(notional_usd) FILTER (is_buyer_maker), 0) AS sell_volume_usd,
    ifnull(sum(notional_usd) FILTER (is_buyer_maker IS NULL), 0) AS unknown_volume_usd,
    buy_volume_usd / nullif(buy_volume_usd + sell_volume_usd, 0) AS buy_share
FROM dedup_trades
GROUP BY symbol, hour_start
