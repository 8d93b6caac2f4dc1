WITH cells AS (
    SELECT 'raw_trades' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_trades)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_markets', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_markets)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_sentiment', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_sentiment)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT 'raw_trades' AS table_name, column_name, column_type FROM (DESCRIBE raw_trades)
    UNION ALL SELECT 'raw_markets', column_name, column_type FROM (DESCRIBE raw_markets)
    UNION ALL SELECT 'raw_sentiment', column_name, column_type FROM (DESCRIBE raw_sentiment)
), widths(column_name, width) AS (VALUES
    ('coin_id', 100), ('symbol', 20), ('name', 200), ('ingested_date', 10), ('score_date', 10)
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
    row_count - count(value) AS null_count,
    if(column_type = 'VARCHAR', max(strlen(value)), NULL)::INT AS max_bytes,
    if(column_type = 'VARCHAR', count(*) FILTER (strlen(value) > ifnull(width, 50)), NULL)
        AS overlong_count
FROM declared LEFT JOIN cells USING (table_name, column_name) LEFT JOIN widths USING (column_name)
GROUP BY table_name, column_name, column_type
