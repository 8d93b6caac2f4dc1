-- uses: trade_id_gaps, received_ticks
SELECT gap.symbol, first_missing_id, last_missing_id, count(trade_id) AS recovered_count,
    missing_count - count(trade_id) AS still_missing,
    sum(quote_qty) FILTER (price > 0 AND isfinite(quote_qty)) AS recovered_volume_usd
FROM trade_id_gaps AS gap
LEFT JOIN (
    FROM received_ticks
    QUALIFY 1 = row_number() OVER (
        PARTITION BY symbol, trade_id ORDER BY received_at DESC, message_id DESC
    )
) AS tick ON tick.symbol = gap.symbol AND trade_id BETWEEN first_missing_id AND last_missing_id
GROUP BY gap.symbol, first_missing_id, last_missing_id, missing_count
