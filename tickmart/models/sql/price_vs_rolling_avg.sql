-- uses: star_join
SELECT full_date, close_price, rolling_7d_avg_price AS rolling_avg_7d
FROM star_join
WHERE symbol = 'BTC'
