-- uses: coin_returns
-- The rows of the coin segments, without the cluster.
SELECT coin_id, ln(cap) AS log_cap, ln(volume) AS log_volume, volatility
FROM (
    SELECT coin_id, avg(market_cap_usd) AS cap, avg(total_volume_usd) AS volume
    FROM stage_markets GROUP BY coin_id HAVING cap > 0 AND volume > 0
)
JOIN (
    SELECT coin_id, stddev_samp(daily_return) AS volatility
    FROM coin_returns GROUP BY coin_id HAVING count(daily_return) >= 10
) USING (coin_id)
