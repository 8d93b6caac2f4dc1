-- uses: fact_rows, dim_coin, dim_date, dim_sentiment
SELECT
    coin_id, symbol, name, full_date, week, day_of_week, is_weekend, score, classification,
    fact.* EXCLUDE (trade_id, date_key, coin_key, sentiment_key)
FROM fact_rows AS fact
JOIN dim_coin USING (coin_key)
JOIN dim_date USING (date_key)
LEFT JOIN dim_sentiment USING (sentiment_key)
