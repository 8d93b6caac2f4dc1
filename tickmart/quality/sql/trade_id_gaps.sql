SELECT symbol,
    lag(trade_id) OVER (PARTITION BY symbol ORDER BY trade_id) + 1 AS first_missing_id,
    trade_id - 1 AS last_missing_id,
    trade_id - first_missing_id AS missing_count
FROM (SELECT DISTINCT upper(symbol) AS symbol, trade_id FROM raw_trades)
WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
QUALIFY missing_count > 0
