-- uses: normalize_markets
SELECT coins.* EXCLUDE (response_id, position)
FROM normalize_markets AS coins JOIN market_responses USING (response_id)
QUALIFY rank() OVER (PARTITION BY run_date, page_no ORDER BY fetched_at, response_id) = 1
