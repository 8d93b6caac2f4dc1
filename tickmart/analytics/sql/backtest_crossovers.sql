-- uses: rolling_avg_crossovers
WITH steps AS (
    SELECT coin_id, market_date, day.close_price,
        coalesce(lag(direction) OVER history = 'above', false) AS held,
        day.close_price / lag(day.close_price) OVER history AS change
    FROM coin_daily_metrics AS day
    ASOF LEFT JOIN rolling_avg_crossovers USING (coin_id, market_date)
    WHERE day.close_price > 0
    WINDOW history AS (PARTITION BY coin_id ORDER BY market_date)
), wealths AS (
    SELECT *, held AND NOT lag(held) OVER history AS enters,
        product(if(held, change, 1)) OVER history AS wealth
    FROM steps
    WINDOW history AS (PARTITION BY coin_id ORDER BY market_date)
)
SELECT coin_id, count(change)::INT AS step_count, count(*) FILTER (held)::INT AS held_steps,
    count(*) FILTER (enters)::INT AS entry_count,
    arg_max(wealth, market_date) AS strategy_growth,
    arg_max(close_price, market_date) / arg_min(close_price, market_date) AS hold_growth,
    min(wealth / peak) AS trough_ratio
FROM (SELECT *, max(wealth) OVER (PARTITION BY coin_id ORDER BY market_date) AS peak FROM wealths)
GROUP BY coin_id
