-- uses: stage_markets
WITH days AS (
    SELECT coin_id, market_date, current_price_usd AS price, market_cap_usd AS cap,
        dense_rank() OVER (ORDER BY market_date) AS step
    FROM stage_markets
), moves AS (
    SELECT days.market_date, count(earlier.cap) AS member_count,
        ifnull(sum(earlier.cap * days.price / earlier.price) / sum(earlier.cap), 1) AS growth
    FROM days
    LEFT JOIN days AS earlier ON earlier.coin_id = days.coin_id AND earlier.step = days.step - 1
        AND days.price > 0 AND earlier.price > 0 AND earlier.cap > 0
    GROUP BY ALL
)
SELECT *, 1000 * product(growth) OVER (ORDER BY market_date) AS index_level FROM moves
