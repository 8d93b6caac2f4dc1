WITH trades AS (
    SELECT message_id, received_at, coalesce(document -> '$.data', document) AS trade
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document
          FROM trade_messages)
), fields AS (
    SELECT
        message_id, received_at,
        try_cast(trade ->> 't' AS BIGINT) AS trade_id,
        trade ->> 's' AS symbol,
        try_cast(trade ->> 'p' AS DOUBLE) AS price,
        try_cast(trade ->> 'q' AS DOUBLE) AS quantity,
        try_cast(trade ->> 'T' AS BIGINT) AS trade_time_ms,
        (trade ->> 'm') = 'true' AS is_buyer_maker
    FROM trades
    WHERE json_type(trade, 't') LIKE '%BIGINT' AND json_type(trade, 'T') LIKE '%BIGINT'
        AND json_type(trade, 's') = 'VARCHAR' AND json_type(trade, 'm') = 'BOOLEAN'
        AND regexp_full_match((trade ->> 'p') || (trade ->> 'q'), '[0-9eE.+-]+')
)
SELECT
    message_id, trade_id, symbol, price, quantity, price * quantity AS quote_qty, trade_time_ms,
    replace(strftime(epoch_ms(trade_time_ms), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
        AS trade_time_utc,
    is_buyer_maker,
    replace(strftime(received_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS ingested_at
FROM fields
WHERE trade_id IS NOT NULL AND isfinite(price) AND isfinite(quantity)
    AND trade_time_ms BETWEEN 0 AND epoch_ms(TIMESTAMP '9999-12-31 23:59:59.999')
