-- uses: stage_markets
SELECT coin_id, price, min(market_date) AS first_date, max(market_date) AS last_date,
    count(*)::INT AS snapshot_count
FROM (
    SELECT coin_id, market_date, current_price_usd AS price,
        row_number() OVER (PARTITION BY coin_id ORDER BY market_date)
            - row_number() OVER (PARTITION BY coin_id, price ORDER BY market_date) AS run
    FROM stage_markets
)
GROUP BY coin_id, price, run
HAVING count(*) >= 3
