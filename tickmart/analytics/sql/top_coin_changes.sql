-- uses: top_coins
WITH steps AS (
    SELECT market_date, lag(market_date) OVER (ORDER BY market_date) AS previous_date
    FROM (SELECT DISTINCT market_date FROM top_coins)
    QUALIFY previous_date IS NOT NULL
)
SELECT steps.market_date, coin_id, previous_date,
    if(min(top.market_date) = previous_date, 'left', 'entered') AS movement, min(position)
        AS position
FROM steps JOIN top_coins AS top ON top.market_date BETWEEN previous_date AND steps.market_date
GROUP BY steps.market_date, coin_id, previous_date
HAVING count(*) = 1
