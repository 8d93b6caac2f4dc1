-- uses: stage_markets
SELECT md5(coin_id) AS coin_key, coin_id, symbol, name, min(market_date) OVER coin
    AS first_seen_date
FROM stage_markets
WINDOW coin AS (PARTITION BY coin_id)
QUALIFY market_date = max(market_date) OVER coin
