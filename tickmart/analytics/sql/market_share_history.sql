-- uses: stage_markets
WITH ranked AS (
    SELECT market_date, coin_id, market_cap_usd,
        100 * market_cap_usd::DOUBLE / nullif(sum(market_cap_usd) OVER same_day, 0) AS pct_of_total,
        rank() OVER (same_day ORDER BY market_cap_usd DESC)::INT AS cap_rank
    FROM stage_markets
    WHERE market_cap_usd IS NOT NULL
    WINDOW same_day AS (PARTITION BY market_date)
)
SELECT ranked.*, earlier.cap_rank - ranked.cap_rank AS rank_change
FROM ranked
LEFT JOIN ranked AS earlier
    ON earlier.coin_id = ranked.coin_id AND earlier.market_date = ranked.market_date - 1
