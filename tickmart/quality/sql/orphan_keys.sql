-- uses: daily_ohlcv, dim_coin, dim_sentiment
SELECT relation, orphan_value, count(*) AS row_count
FROM (
    SELECT 'tick_pair', symbol FROM stage_trades ANTI JOIN pair_coins USING (symbol)
    UNION ALL
    SELECT 'pair_coin', coin_id FROM pair_coins ANTI JOIN dim_coin USING (coin_id)
    UNION ALL
    SELECT 'snapshot_date', market_date::VARCHAR FROM stage_markets WHERE year(market_date) != 2024
    UNION ALL
    SELECT 'snapshot_sentiment', market_date::VARCHAR
    FROM stage_markets ANTI JOIN dim_sentiment ON market_date = score_date
    UNION ALL
    SELECT 'bar_snapshot', pair.coin_id || '|' || trade_date
    FROM daily_ohlcv JOIN pair_coins AS pair USING (symbol)
    ANTI JOIN stage_markets AS snapshot
        ON snapshot.coin_id = pair.coin_id AND market_date = trade_date
) AS orphans(relation, orphan_value)
WHERE orphan_value IS NOT NULL
GROUP BY ALL
