-- uses: quality_report
SELECT *,
    (SELECT count(*) FROM quality_report AS report WHERE report.model = built.model AND NOT passed)
        AS failed_checks
FROM (
    SELECT 'stage_trades', 'staging', 'view', count(*) FROM stage_trades
    UNION ALL SELECT 'stage_markets', 'staging', 'view', count(*) FROM stage_markets
    UNION ALL SELECT 'stage_sentiment', 'staging', 'view', count(*) FROM stage_sentiment
    UNION ALL SELECT 'daily_ohlcv', 'intermediate', 'view', count(*) FROM daily_ohlcv
    UNION ALL SELECT 'coin_daily_metrics', 'intermediate', 'view', count(*) FROM coin_daily_metrics
    UNION ALL SELECT 'dim_coin', 'marts', 'table', count(*) FROM dim_coin
    UNION ALL SELECT 'dim_date', 'marts', 'table', count(*) FROM dim_date
    UNION ALL SELECT 'dim_sentiment', 'marts', 'table', count(*) FROM dim_sentiment
    UNION ALL SELECT 'fact_trades', 'marts', 'table', count(*) FROM fact_rows
) AS built(model, layer, kind, row_count)
