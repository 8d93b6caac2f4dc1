-- uses: star_join
SELECT full_date, symbol, volume_usd
FROM star_join
WHERE symbol IN ('BTC', 'ETH', 'SOL') AND volume_usd IS NOT NULL
