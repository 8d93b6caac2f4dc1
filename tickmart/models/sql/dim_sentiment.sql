-- uses: stage_sentiment
SELECT md5(score_date::VARCHAR) AS sentiment_key, * EXCLUDE (ingested_at)
FROM stage_sentiment
