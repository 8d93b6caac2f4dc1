-- uses: dim_date, fact_rows
SELECT dim_date.*, count(coin_key) AS coin_count,
    count(*) FILTER (trade_count > 0) AS tick_priced_count,
    ifnull(sum(trade_count), 0)::BIGINT AS trade_count,
    count(sentiment_key) > 0 AS has_sentiment
FROM dim_date LEFT JOIN fact_rows USING (date_key)
GROUP BY ALL
