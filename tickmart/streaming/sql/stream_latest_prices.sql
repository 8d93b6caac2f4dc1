-- uses: received_ticks
SELECT symbol, coin_id, trade_id, trade_time, price, quantity
FROM received_ticks LEFT JOIN pair_coins USING (symbol)
WHERE price > 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol ORDER BY trade_time DESC, trade_id DESC, received_at DESC, message_id DESC
)
