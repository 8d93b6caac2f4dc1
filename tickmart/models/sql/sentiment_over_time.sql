-- uses: stage_sentiment
SELECT * EXCLUDE (ingested_at) FROM stage_sentiment
