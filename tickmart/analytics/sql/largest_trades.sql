-- uses: dedup_trades
SELECT symbol, trade_date,
    row_number() OVER (pair_day ORDER BY notional_usd DESC, trade_id)::INT AS position,
    trade_id, trade_time, notional_usd, notional_usd / sum(notional_usd) OVER pair_day AS day_share
FROM dedup_trades
WINDOW pair_day AS (PARTITION BY symbol, trade_date)
QUALIFY position <= 5
