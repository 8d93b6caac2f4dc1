-- uses: fact_days
WITH days AS (
    SELECT coin_id,
        unnest(generate_series(min(market_date), max(market_date), INTERVAL 1 DAY))::DATE
            AS full_date
    FROM fact_days
    GROUP BY coin_id
)
SELECT days.coin_id, full_date, close_price, (full_date - market_date)::INT AS days_stale,
    avg(close_price) OVER (PARTITION BY days.coin_id ORDER BY full_date ROWS 6 PRECEDING)
        AS avg_7_days
FROM days ASOF JOIN fact_days AS fact ON fact.coin_id = days.coin_id AND full_date >= market_date
