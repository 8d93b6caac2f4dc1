WITH versions AS (
    SELECT * REPLACE (upper(symbol) AS symbol), false AS landed FROM raw_trades
    UNION ALL
    SELECT * EXCLUDE (dt, flush_hour) REPLACE (upper(symbol) AS symbol), true FROM landed_trades
)
SELECT * EXCLUDE (landed),
    CASE WHEN NOT landed THEN 'kept'
        WHEN bool_and(landed) OVER (PARTITION BY symbol, trade_id) THEN 'inserted'
        ELSE 'replaced' END AS outcome
FROM versions
WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol, trade_id
    ORDER BY landed DESC, ingested_at DESC, price DESC, quantity DESC, quote_qty DESC,
        trade_time_ms DESC, trade_time_utc DESC, is_buyer_maker DESC
)
