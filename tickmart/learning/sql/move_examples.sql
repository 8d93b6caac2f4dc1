-- uses: coin_returns
-- The rows of the large-move estimates, without the probability.
SELECT coin_id, market_date, daily_return NOT BETWEEN -0.05 AND 0.05 AS large_move
FROM coin_returns
WHERE daily_return IS NOT NULL AND market_date >= DATE '2024-02-20'
