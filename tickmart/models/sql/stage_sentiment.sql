SELECT DISTINCT ON (raw.score_date)
    try_cast(raw.score_date AS DATE) AS score_date, score, classification, ingested_at
FROM raw_sentiment AS raw
WHERE score IS NOT NULL
    AND regexp_full_match(raw.score_date, '\d{4}-\d\d-\d\d')
    AND try_cast(raw.score_date AS DATE) >= DATE '0001-01-01'
ORDER BY ingested_at DESC, score DESC, classification DESC
