WITH pages AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS coins
    FROM market_responses
    WHERE http_status = 200
), records AS (
    SELECT *
    FROM (SELECT response_id, run_date, fetched_at, unnest(coins) AS coin,
              generate_subscripts(coins, 1) - 1 AS position
          FROM pages)
    QUALIFY bool_and(
        json_type(coin, ['id', 'symbol', 'name'])
            IS NOT DISTINCT FROM ['VARCHAR', 'VARCHAR', 'VARCHAR']
    ) OVER (PARTITION BY response_id)
), numbered AS (
    SELECT
        *,
        list_transform(
            json_extract(coin, [
                'current_price', 'market_cap', 'market_cap_rank', 'total_volume', 'high_24h',
                'low_24h', 'price_change_24h', 'price_change_percentage_24h', 'circulating_supply',
                'total_supply'
            ]),
            lambda item: if(json_type(item) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), item::VARCHAR, NULL)
        ) AS texts,
        list_transform(texts, lambda text: if(isfinite(try_cast(text AS DOUBLE)),
            try_cast(text AS DOUBLE), NULL)) AS reals,
        list_transform(texts, lambda text: if(regexp_full_match(text, '-?\d+'),
            try_cast(text AS BIGINT), try_cast(trunc(try_cast(text AS DOUBLE)) AS BIGINT)))
                AS wholes
    FROM records
)
SELECT
    response_id, position::INT AS position,
    coin ->> 'id' AS coin_id, upper(coin ->> 'symbol') AS symbol, coin ->> 'name' AS name,
    reals[1] AS current_price_usd, wholes[2] AS market_cap_usd,
    try_cast(wholes[3] AS INT) AS market_cap_rank, wholes[4] AS total_volume_usd,
    reals[5] AS high_24h_usd, reals[6] AS low_24h_usd,
    reals[7] AS price_change_24h, reals[8] AS price_change_pct_24h,
    reals[9] AS circulating_supply, reals[10] AS total_supply,
    if(json_type(coin, 'last_updated') = 'VARCHAR', coin ->> 'last_updated', NULL) AS last_updated,
    run_date::VARCHAR AS ingested_date,
    replace(strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS ingested_at
FROM numbered
