-- uses: stage_markets
SELECT market_date,
    row_number() OVER (PARTITION BY market_date ORDER BY market_cap_usd DESC, coin_id)::INT
        AS position,
    coin_id, symbol, market_cap_usd
FROM stage_markets
QUALIFY position <= 20
