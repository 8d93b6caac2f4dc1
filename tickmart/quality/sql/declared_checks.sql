WITH suite(model, filled, distinct_columns) AS (VALUES
    ('stage_markets', 'coin_id symbol market_date current_price_usd market_cap_usd', NULL),
    ('stage_sentiment', 'score_date score classification', 'score_date'),
    ('stage_trades', 'trade_id symbol price trade_date', 'trade_id'),
    ('daily_ohlcv', 'symbol trade_date open_price vwap', NULL),
    ('coin_daily_metrics', 'coin_id market_date close_price market_cap_usd', NULL),
    ('dim_coin', 'coin_key coin_id symbol first_seen_date', 'coin_key coin_id'),
    ('dim_date', 'date_key full_date year is_weekend', 'date_key full_date'),
    ('dim_sentiment', 'sentiment_key score_date score classification', 'sentiment_key score_date'),
    ('fact_trades', 'trade_id date_key coin_key open_price close_price volume_usd market_cap_usd',
        'trade_id')
)
SELECT model, unnest(split(filled, ' ')) AS column_name, 'not_null' AS check_name FROM suite
UNION ALL SELECT model, unnest(split(distinct_columns, ' ')), 'unique' FROM suite
UNION ALL SELECT unnest(['stage_sentiment', 'dim_sentiment']), 'classification', 'accepted_values'
UNION ALL SELECT 'fact_trades', unnest(['date_key', 'coin_key']), 'relationships'
