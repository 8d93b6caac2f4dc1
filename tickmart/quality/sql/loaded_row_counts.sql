SELECT source, symbol, load_day, count(*) AS row_count, max(ingested_at) AS last_ingested_at
FROM (
    SELECT 'trades', symbol, trade_time_utc[:10], ingested_at FROM raw_trades
    UNION ALL SELECT 'markets', NULL, ingested_date, ingested_at FROM raw_markets
    UNION ALL SELECT 'sentiment', NULL, score_date, ingested_at FROM raw_sentiment
) AS loaded(source, symbol, load_day, ingested_at)
GROUP BY ALL
