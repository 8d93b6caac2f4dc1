-- uses: stage_markets
WITH prices AS (
    SELECT coin_id, market_date, current_price_usd AS price FROM stage_markets WHERE price > 0
), changes AS (
    SELECT prices.*, prices.price / earlier.price - 1 AS daily_return
    FROM prices
    LEFT JOIN prices AS earlier
        ON earlier.coin_id = prices.coin_id AND earlier.market_date = prices.market_date - 1
)
SELECT *,
    stddev_samp(daily_return) OVER (history RANGE INTERVAL 29 DAY PRECEDING) AS volatility_30d,
    price / max(price) OVER history - 1 AS drawdown
FROM changes
WINDOW history AS (PARTITION BY coin_id ORDER BY market_date)
