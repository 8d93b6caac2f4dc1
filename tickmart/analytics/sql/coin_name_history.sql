-- uses: stage_markets
WITH starts AS (
    SELECT * FROM stage_markets
    QUALIFY [symbol, name] IS DISTINCT FROM
        lag([symbol, name]) OVER (PARTITION BY coin_id ORDER BY market_date)
)
SELECT coin_id, row_number() OVER history::INT AS version_no, symbol, name,
    market_date AS valid_from, lead(market_date) OVER history AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY coin_id ORDER BY market_date)
