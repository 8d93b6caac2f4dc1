-- uses: ingest_markets
SELECT * FROM raw_markets
UNION ALL
SELECT * FROM ingest_markets ANTI JOIN raw_markets USING (ingested_date)
