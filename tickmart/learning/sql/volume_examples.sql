-- uses: stage_markets
-- The rows of the volume forecast, without the prediction.
WITH volumes AS (
    SELECT coin_id, market_date, total_volume_usd AS volume FROM stage_markets WHERE volume > 0
)
SELECT volumes.coin_id, volumes.market_date,
    volumes.volume AS actual_volume, earlier.volume AS previous_volume
FROM volumes
JOIN volumes AS earlier
    ON earlier.coin_id = volumes.coin_id AND earlier.market_date = volumes.market_date - 1
WHERE volumes.market_date >= DATE '2024-02-20'
