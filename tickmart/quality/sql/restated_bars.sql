-- uses: daily_ohlcv
WITH ticks AS (
    SELECT upper(symbol) AS symbol, trade_id, price, quote_qty,
        try_cast(trade_time_utc[:10] AS DATE) AS trade_date,
        try_strptime(regexp_extract(trade_time_utc, '^.{10}T\d\d:\d\d:\d\d'), '%Y-%m-%dT%H:%M:%S')
            AS traded,
        ifnull(ingested_at >= (trade_date + 1) || 'T03:00:00', false) AS late
    FROM raw_trades
    WHERE trade_id IS NOT NULL AND isfinite(price) AND price > 0
        AND regexp_matches(trade_time_utc, '^\d{4}-\d\d-\d\d')
), published AS (
    SELECT symbol, trade_date, count(*) FILTER (late) AS late_ticks,
        last(price ORDER BY traded NULLS FIRST, trade_id, price) FILTER (NOT late)
            AS published_close,
        sum(quote_qty) FILTER (NOT late AND isfinite(quote_qty)) AS published_volume
    FROM ticks
    GROUP BY ALL
)
SELECT symbol, trade_date, late_ticks, published_close, close_price, published_volume, volume_usd
FROM published JOIN daily_ohlcv USING (symbol, trade_date)
WHERE late_ticks > 0
