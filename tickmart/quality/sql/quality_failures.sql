-- uses: declared_checks, fact_rows, dim_coin, dim_date
WITH all_rows AS (
    SELECT 'stage_trades' AS model, COLUMNS(*)::VARCHAR FROM stage_trades
    UNION ALL BY NAME SELECT 'stage_markets' AS model, COLUMNS(*)::VARCHAR FROM stage_markets
    UNION ALL BY NAME SELECT 'stage_sentiment' AS model, COLUMNS(*)::VARCHAR FROM stage_sentiment
    UNION ALL BY NAME SELECT 'daily_ohlcv' AS model, COLUMNS(*)::VARCHAR FROM daily_ohlcv
    UNION ALL BY NAME SELECT 'coin_daily_metrics'
        AS model, COLUMNS(*)::VARCHAR FROM coin_daily_metrics
    UNION ALL BY NAME SELECT 'dim_coin' AS model, COLUMNS(*)::VARCHAR FROM dim_coin
    UNION ALL BY NAME SELECT 'dim_date' AS model, COLUMNS(*)::VARCHAR FROM dim_date
    UNION ALL BY NAME SELECT 'dim_sentiment' AS model, COLUMNS(*)::VARCHAR FROM dim_sentiment
    UNION ALL BY NAME SELECT 'fact_trades' AS model, COLUMNS(*)::VARCHAR FROM fact_rows
), counted AS (
    SELECT model, column_name, check_name, value, count(*) AS row_count
    FROM all_rows UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (model))))
    JOIN declared_checks USING (model, column_name)
    GROUP BY ALL
)
SELECT * FROM counted
WHERE CASE check_name
    WHEN 'not_null' THEN value IS NULL
    WHEN 'unique' THEN value IS NOT NULL AND row_count > 1
    WHEN 'accepted_values'
        THEN value NOT IN ('Extreme Fear', 'Fear', 'Neutral', 'Greed', 'Extreme Greed')
    ELSE if(column_name = 'date_key',
        value NOT IN (SELECT date_key FROM dim_date), value NOT IN (SELECT coin_key FROM dim_coin))
END
