-- uses: star_join
SELECT full_date, symbol, close_price FROM star_join WHERE symbol IN ('BTC', 'ETH', 'SOL')
