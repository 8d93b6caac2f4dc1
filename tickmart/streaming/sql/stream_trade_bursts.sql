-- uses: received_ticks
WITH instants AS (
    SELECT symbol, trade_time, count(DISTINCT trade_id) AS trades,
        trade_time - lag(trade_time) OVER (PARTITION BY symbol ORDER BY trade_time) AS pause
    FROM received_ticks
    WHERE price > 0
    GROUP BY symbol, trade_time
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 60 SECOND)
        OVER (PARTITION BY symbol ORDER BY trade_time) AS burst
    FROM instants
)
SELECT symbol, min(trade_time) AS first_time, max(trade_time) AS last_time,
    sum(trades)::BIGINT AS trade_count
FROM numbered
GROUP BY symbol, burst
