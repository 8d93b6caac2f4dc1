-- uses: ingest_markets, ingest_sentiment
WITH days AS (
    SELECT 'markets' AS source, run_date, count(*) AS attempts,
        (SELECT count(*) FROM ingest_markets WHERE ingested_date = run_date::VARCHAR)
            AS rows_landed,
        EXISTS (FROM raw_markets WHERE ingested_date = run_date::VARCHAR) AS present
    FROM market_responses GROUP BY run_date
    UNION ALL
    SELECT 'sentiment', run_date, count(*),
        (SELECT count(*) FROM ingest_sentiment WHERE score_date = run_date::VARCHAR),
        EXISTS (FROM raw_sentiment WHERE score_date = run_date::VARCHAR)
    FROM sentiment_responses GROUP BY run_date
)
SELECT source, run_date, attempts, rows_landed,
    CASE WHEN rows_landed = 0 THEN 'failed' WHEN present THEN 'skipped' ELSE 'loaded' END AS status,
    if(present, 0, rows_landed) AS rows_loaded
FROM days
