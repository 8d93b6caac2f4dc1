-- uses: stage_trades
SELECT period, date_trunc(period, trade_date)::DATE AS period_start, count(*) AS row_count,
    count(DISTINCT (symbol, trade_id)) AS distinct_trades
FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM stage_trades)
WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
GROUP BY ALL
