-- uses: fact_days, dim_sentiment
-- The fact table without its load time, which differs from run to run.
SELECT
    md5(coin_id || '|' || market_date) AS trade_id,
    md5(market_date::VARCHAR) AS date_key,
    md5(coin_id) AS coin_key,
    (SELECT sentiment_key FROM dim_sentiment WHERE score_date = market_date) AS sentiment_key,
    * EXCLUDE (coin_id, symbol, name, market_date)
FROM fact_days
