-- uses: received_ticks
SELECT * EXCLUDE (message_id, received_at, trade_time),
    trade_time::DATE AS dt, hour(trade_time)::INT AS hour
FROM received_ticks
QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol, dt, hour, trade_id ORDER BY received_at DESC, message_id DESC
)
