-- uses: coin_daily_metrics
SELECT coin_id, market_date, if(close_price > rolling_7d_avg_price, 'above', 'below') AS direction,
    close_price, rolling_7d_avg_price
FROM coin_daily_metrics
WHERE abs(close_price - rolling_7d_avg_price) > 1e-9 * abs(rolling_7d_avg_price)
QUALIFY direction != lag(direction) OVER (PARTITION BY coin_id ORDER BY market_date)
