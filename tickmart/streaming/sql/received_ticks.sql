-- uses: normalize_trades
SELECT ticks.* REPLACE (upper(symbol) AS symbol), received_at, epoch_ms(trade_time_ms) AS trade_time
FROM normalize_trades AS ticks JOIN trade_messages USING (message_id)
