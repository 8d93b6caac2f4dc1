SELECT
    trade_id,
    upper(symbol) AS symbol,
    price,
    CASE WHEN isfinite(quantity) THEN quantity END AS quantity,
    CASE WHEN isfinite(quote_qty) THEN quote_qty END AS quote_qty,
    CASE WHEN regexp_matches(text, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d') AND text >= '0001'
        THEN try_strptime(text[:19], '%Y-%m-%dT%H:%M:%S') END AS trade_time_utc,
    CASE WHEN regexp_matches(text, '^\d{4}-\d\d-\d\d') AND text >= '0001'
        THEN try_cast(text[:10] AS DATE) END AS trade_date,
    is_buyer_maker
FROM (SELECT *, trade_time_utc AS text FROM raw_trades)
WHERE trade_id IS NOT NULL AND isfinite(price) AND price > 0
