WITH versions AS (
    SELECT upper(symbol) AS symbol, trade_id, price, quantity, trade_time_ms, ingested_at,
        row_number() OVER (trade ORDER BY ingested_at NULLS FIRST, price, quantity, trade_time_ms)
            AS version_no,
        count(*) OVER trade AS version_count
    FROM raw_trades
    WHERE isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity > 0
        AND trade_time_ms BETWEEN 0 AND epoch_ms(TIMESTAMP '9999-12-31 23:59:59.999')
    WINDOW trade AS (PARTITION BY upper(symbol), trade_id)
)
SELECT symbol, trade_id, newest.version_count,
    oldest.price AS first_price, newest.price AS last_price,
    oldest.quantity AS first_quantity, newest.quantity AS last_quantity,
    newest.trade_time_ms - oldest.trade_time_ms AS time_shift_ms,
    newest.ingested_at AS corrected_at
FROM versions AS oldest JOIN versions AS newest USING (symbol, trade_id)
WHERE oldest.version_no = 1 AND newest.version_no = newest.version_count
    AND (first_price != last_price OR first_quantity != last_quantity OR time_shift_ms != 0)
