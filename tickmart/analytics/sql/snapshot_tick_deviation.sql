-- uses: stage_markets, dedup_trades
WITH snapshots AS (
    SELECT coin_id, market_date, pair.symbol, current_price_usd AS snapshot_price,
        try_strptime(regexp_extract(ingested_at, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d'),
            '%Y-%m-%dT%H:%M:%S') AS snapshot_time
    FROM stage_markets JOIN pair_coins AS pair USING (coin_id)
)
SELECT coin_id, market_date, snapshot_time, snapshot_price, trade_id, trade_time,
    price AS tick_price, price / nullif(snapshot_price, 0) AS price_ratio
FROM snapshots
LEFT JOIN dedup_trades AS tick ON tick.symbol = snapshots.symbol AND trade_time <= snapshot_time
QUALIFY 1 = row_number() OVER (
    PARTITION BY coin_id, market_date ORDER BY trade_time DESC, trade_id DESC
)
