-- uses: star_join
SELECT coin_id, classification, count(*)::INT AS day_count, avg(volume_usd) AS avg_volume_usd,
    count(change)::INT AS return_days, count(*) FILTER (change > 0)::INT AS up_days,
    avg(change) AS avg_next_return
FROM (
    SELECT fact.*, later.close_price / fact.close_price - 1 AS change
    FROM star_join AS fact
    LEFT JOIN star_join AS later ON later.coin_id = fact.coin_id
        AND later.full_date = fact.full_date + 1 AND fact.close_price > 0 AND later.close_price > 0
)
GROUP BY ALL
