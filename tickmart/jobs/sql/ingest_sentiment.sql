-- uses: normalize_sentiment
SELECT scores.* EXCLUDE (response_id, position)
FROM normalize_sentiment AS scores JOIN sentiment_responses USING (response_id)
WHERE score_date = run_date::VARCHAR
QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY fetched_at, response_id, position) = 1
