-- uses: ingest_sentiment
SELECT * FROM raw_sentiment
UNION ALL
SELECT * FROM ingest_sentiment ANTI JOIN raw_sentiment USING (score_date)
