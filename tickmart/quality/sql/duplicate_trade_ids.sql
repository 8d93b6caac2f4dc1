-- uses: stage_trades
SELECT trade_id, count(*) AS row_count, count(DISTINCT [symbol]) AS pair_count,
    row_count - pair_count AS surplus_rows,
    count(DISTINCT (symbol, price, quantity)) > pair_count AS conflicting
FROM stage_trades
GROUP BY trade_id
HAVING row_count > 1
