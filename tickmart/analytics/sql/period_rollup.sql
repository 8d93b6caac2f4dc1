-- uses: fact_days
SELECT coin_id, period, date_trunc(period, market_date)::DATE AS period_start,
    first(open_price ORDER BY market_date) AS open_price,
    max(high_price) AS high_price, min(low_price) AS low_price,
    last(close_price ORDER BY market_date) AS close_price, sum(volume_usd) AS volume_usd,
    last(market_cap_usd ORDER BY market_date) AS market_cap_usd,
    sum(trade_count)::BIGINT AS trade_count, count(*)::INT AS day_count
FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS period FROM fact_days)
GROUP BY ALL
