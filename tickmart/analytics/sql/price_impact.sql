-- uses: dedup_trades
WITH hours AS (
    SELECT symbol,
        ln(last(price ORDER BY trade_time, trade_id)
            / first(price ORDER BY trade_time, trade_id)) AS y,
        sum(notional_usd * ifnull(1 - 2 * is_buyer_maker::INT, 0)) / sum(notional_usd) AS x
    FROM dedup_trades
    GROUP BY symbol, date_trunc('hour', trade_time)
    HAVING count(*) >= 2
)
SELECT symbol, count(*)::INT AS hour_count,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
    if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
    if(min(x) < max(x) AND min(y) < max(y), corr(y, x) ** 2, NULL) AS r_squared
FROM hours
GROUP BY symbol
HAVING count(*) >= 10
