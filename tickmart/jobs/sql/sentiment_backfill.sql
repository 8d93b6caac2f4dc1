-- uses: stage_sentiment, normalize_sentiment
SELECT score_date, score, classification, 'loaded' AS origin FROM stage_sentiment
UNION ALL
SELECT score_date::DATE, score, classification, 'backfilled'
FROM normalize_sentiment JOIN sentiment_responses USING (response_id)
WHERE score_date::DATE NOT IN (SELECT score_date FROM stage_sentiment)
QUALIFY 1 = row_number() OVER (
    PARTITION BY score_date ORDER BY fetched_at DESC, response_id DESC, position
)
