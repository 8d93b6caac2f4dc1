-- uses: daily_ohlcv, stage_markets
WITH candidates AS (
    SELECT bar.symbol, coin_id, count(*)::INT AS matched_days,
        count(*) FILTER (
            current_price_usd > 0 AND close_price / current_price_usd BETWEEN 0.8 AND 1.25
        )::INT AS agreeing_days
    FROM daily_ohlcv AS bar
    JOIN stage_markets AS snapshot
        ON snapshot.symbol || 'USDT' = bar.symbol AND market_date = trade_date
    GROUP BY ALL
)
SELECT candidates.*, count(*) OVER (PARTITION BY symbol)::INT AS candidate_coins,
    pair_coins.coin_id AS configured_coin_id
FROM candidates LEFT JOIN pair_coins USING (symbol)
QUALIFY agreeing_days > 0
    AND row_number() OVER (PARTITION BY symbol ORDER BY agreeing_days DESC, candidates.coin_id) = 1
