-- uses: normalize_trades
WITH ticks AS (
    SELECT upper(symbol) AS symbol, trade_id, epoch_ms(trade_time_ms)::DATE AS trade_date,
        list(layer) AS layers
    FROM (
        SELECT 1 AS layer, symbol, trade_id, trade_time_ms FROM normalize_trades
        UNION ALL SELECT 2, symbol, trade_id, trade_time_ms FROM landed_trades
        UNION ALL SELECT 3, symbol, trade_id, trade_time_ms FROM raw_trades
    )
    WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
        AND trade_time_ms BETWEEN 0 AND epoch_ms(TIMESTAMP '9999-12-31 23:59:59.999')
    GROUP BY ALL
)
SELECT symbol, trade_date,
    count(*) FILTER (1 IN layers) AS received,
    count(*) FILTER (2 IN layers) AS landed,
    count(*) FILTER (3 IN layers) AS loaded,
    count(*) FILTER (1 IN layers AND 2 NOT IN layers) AS received_not_landed,
    count(*) FILTER (2 IN layers AND 3 NOT IN layers) AS landed_not_loaded
FROM ticks
GROUP BY ALL
