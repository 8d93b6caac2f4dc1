-- uses: stage_markets
SELECT DISTINCT ON (coin_id, symbol, name) coin_id, symbol, name, market_date AS first_seen_date
FROM stage_markets
ORDER BY market_date
