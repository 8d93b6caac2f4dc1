-- uses: normalize_markets, normalize_sentiment
-- The failed responses without their reasons, whose wording is free.
WITH attempts AS (
    SELECT 'markets' AS source, response_id, run_date, page_no, http_status,
        response_id IN (SELECT response_id FROM normalize_markets) AS answered
    FROM market_responses
    UNION ALL
    SELECT 'sentiment', response_id, run_date, NULL, http_status,
        EXISTS (FROM normalize_sentiment AS record
                WHERE record.response_id = asked.response_id AND score_date = run_date::VARCHAR)
    FROM sentiment_responses AS asked
)
SELECT source, response_id, run_date, http_status,
    bool_or(answered) OVER (PARTITION BY source, run_date, page_no) AS recovered
FROM attempts
QUALIFY NOT answered
