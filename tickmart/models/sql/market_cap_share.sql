-- uses: star_join
SELECT
    symbol, name, market_cap_usd,
    round(market_cap_usd::HUGEINT * 1000 / nullif(sum(market_cap_usd) OVER (), 0)) / 10
        AS pct_of_total
FROM (SELECT * FROM star_join QUALIFY rank() OVER (ORDER BY full_date DESC) = 1)
WHERE market_cap_usd IS NOT NULL
