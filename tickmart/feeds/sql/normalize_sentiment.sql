WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM sentiment_responses
    WHERE http_status = 200
), records AS (
    SELECT response_id, fetched_at, unnest(history) AS record,
        generate_subscripts(history, 1) - 1 AS position
    FROM (SELECT *, json_extract(document, '$.data[*]') AS history FROM documents)
    WHERE coalesce(document ->> '$.metadata.error', '') = ''
), valid AS (
    SELECT *, epoch_ms((record ->> 'timestamp')::BIGINT * 1000) AS scored_at
    FROM records
    WHERE json_type(record, ['value', 'timestamp', 'value_classification'])
            = ['VARCHAR', 'VARCHAR', 'VARCHAR']
        AND regexp_full_match(record ->> 'value', '\d{1,9}')
        AND regexp_full_match(record ->> 'timestamp', '\d{1,11}')
)
SELECT
    response_id, position::INT AS position,
    strftime(scored_at, '%Y-%m-%d') AS score_date,
    (record ->> 'value')::INT AS score,
    record ->> 'value_classification' AS classification,
    strftime(scored_at, '%Y-%m-%dT%H:%M:%S+00:00') AS timestamp_utc,
    replace(strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS ingested_at
FROM valid
