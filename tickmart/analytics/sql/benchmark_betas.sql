-- uses: coin_returns
SELECT coin_id, benchmark_id, count(*)::INT AS common_days,
    CASE WHEN min(x) = max(x) THEN NULL WHEN min(y) = max(y) THEN 0
        ELSE covar_samp(y, x) / var_samp(x) END AS beta,
    if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
FROM (SELECT coin_id, market_date, daily_return AS y FROM coin_returns)
JOIN (SELECT coin_id AS benchmark_id, market_date, daily_return AS x FROM coin_returns)
    USING (market_date)
WHERE benchmark_id IN ('bitcoin', 'ethereum', 'solana') AND x IS NOT NULL AND y IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 20
