-- uses: normalize_markets
SELECT * EXCLUDE (response_id, position, last_updated, ingested_date, ingested_at),
    ingested_date::DATE AS market_date, ingested_at
FROM normalize_markets
WHERE current_price_usd IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY coin_id, market_date
    ORDER BY ingested_at DESC, symbol DESC, name DESC, current_price_usd DESC,
        market_cap_usd DESC, market_cap_rank DESC, total_volume_usd DESC, high_24h_usd DESC,
        low_24h_usd DESC, price_change_24h DESC, price_change_pct_24h DESC,
        circulating_supply DESC, total_supply DESC
)
