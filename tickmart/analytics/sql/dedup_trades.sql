SELECT upper(symbol) AS symbol, trade_id, price, quantity, price * quantity AS notional_usd,
    epoch_ms(trade_time_ms) AS trade_time, trade_time::DATE AS trade_date, is_buyer_maker
FROM raw_trades
WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
    AND isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity > 0
    AND trade_time_ms BETWEEN 0 AND epoch_ms(TIMESTAMP '9999-12-31 23:59:59.999')
QUALIFY 1 = row_number() OVER (
    PARTITION BY upper(symbol), trade_id
    ORDER BY ingested_at DESC, price DESC, quantity DESC, trade_time_ms DESC, is_buyer_maker DESC
)
