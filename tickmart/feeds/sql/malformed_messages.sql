-- uses: normalize_trades
-- The rejected messages without their reasons, whose wording is free.
SELECT * FROM trade_messages ANTI JOIN normalize_trades USING (message_id)
