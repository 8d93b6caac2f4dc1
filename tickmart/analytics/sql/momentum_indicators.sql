-- uses: coin_daily_metrics
WITH histories AS (
    SELECT coin_id, market_date, close_price,
        list(close_price) OVER (PARTITION BY coin_id ORDER BY market_date) AS closes
    FROM coin_daily_metrics
), smoothed AS (
    SELECT *,
        nullif(list_transform(range(1, len(closes)), lambda i: closes[i + 1] - closes[i]), [])
            AS moves,
        list_reduce(list_transform(moves, lambda m: greatest(m, 0)), lambda s, x: s + (x - s) / 14)
            AS gain,
        list_reduce(list_transform(moves, lambda m: greatest(-m, 0)), lambda s, x: s + (x - s) / 14)
            AS loss
    FROM histories
)
SELECT coin_id, market_date, close_price,
    list_reduce(closes, lambda s, x: s + 2 / 13 * (x - s)) AS ema_12,
    list_reduce(closes, lambda s, x: s + 2 / 27 * (x - s)) AS ema_26,
    100 * gain / nullif(gain + loss, 0) AS rsi_14
FROM smoothed
