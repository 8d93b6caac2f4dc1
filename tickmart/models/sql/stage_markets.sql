SELECT *
FROM (
    SELECT
        coin_id, upper(symbol) AS symbol, name, current_price_usd,
        market_cap_usd, market_cap_rank, total_volume_usd,
        if(isfinite(high_24h_usd), high_24h_usd, NULL) AS high_24h_usd,
        if(isfinite(low_24h_usd), low_24h_usd, NULL) AS low_24h_usd,
        if(isfinite(price_change_24h), price_change_24h, NULL) AS price_change_24h,
        if(isfinite(price_change_pct_24h), price_change_pct_24h, NULL) AS price_change_pct_24h,
        if(isfinite(circulating_supply), circulating_supply, NULL) AS circulating_supply,
        if(isfinite(total_supply), total_supply, NULL) AS total_supply,
        try_cast(ingested_date AS DATE) AS market_date,
        ingested_at
    FROM raw_markets
    WHERE regexp_full_match(ingested_date, '\d{4}-\d\d-\d\d') AND ingested_date >= '0001'
)
WHERE coin_id IS NOT NULL AND isfinite(current_price_usd) AND market_date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY coin_id, market_date
    ORDER BY ingested_at DESC, symbol DESC, name DESC, current_price_usd DESC,
        market_cap_usd DESC, market_cap_rank DESC, total_volume_usd DESC, high_24h_usd DESC,
        low_24h_usd DESC, price_change_24h DESC, price_change_pct_24h DESC,
        circulating_supply DESC, total_supply DESC
)
