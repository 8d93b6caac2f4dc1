-- uses: stage_markets, daily_ohlcv
SELECT
    *,
    avg(close_price) OVER (PARTITION BY coin_id ORDER BY market_date ROWS 6 PRECEDING)
        AS rolling_7d_avg_price
FROM (
    SELECT
        coin_id, snapshot.symbol, name, market_date,
        ifnull(open_price, current_price_usd) AS open_price,
        ifnull(high_price, high_24h_usd) AS high_price,
        ifnull(low_price, low_24h_usd) AS low_price,
        ifnull(close_price, current_price_usd) AS close_price,
        ifnull(volume_usd, total_volume_usd) AS volume_usd,
        market_cap_usd,
        ifnull(trade_count, 0) AS trade_count,
        vwap
    FROM stage_markets AS snapshot
    LEFT JOIN pair_coins AS pair USING (coin_id)
    LEFT JOIN daily_ohlcv AS bar ON bar.symbol = pair.symbol AND trade_date = market_date
)
