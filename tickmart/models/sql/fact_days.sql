-- uses: coin_daily_metrics
SELECT * FROM coin_daily_metrics WHERE year(market_date) = 2024
