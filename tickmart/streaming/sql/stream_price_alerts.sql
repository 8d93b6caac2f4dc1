-- uses: received_ticks, stage_markets
WITH compared AS (
    SELECT tick.*, current_price_usd AS snapshot_price
    FROM (SELECT *, trade_time::DATE AS trade_date
        FROM received_ticks JOIN pair_coins USING (symbol)) AS tick
    ASOF JOIN (FROM stage_markets WHERE current_price_usd > 0) AS snapshot
        ON snapshot.coin_id = tick.coin_id AND trade_date >= market_date
)
SELECT symbol, trade_date, if(price > snapshot_price, 'up', 'down') AS direction,
    trade_id, trade_time, price, snapshot_price
FROM compared
WHERE price > 0 AND price / snapshot_price NOT BETWEEN 0.95 AND 1.05
QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol, trade_date, direction ORDER BY trade_time, trade_id, message_id
)
