-- uses: quality_failures
SELECT model, column_name, check_name,
    if(check_name IN ('unique', 'accepted_values'),
        count(row_count), ifnull(sum(row_count), 0))::BIGINT
        AS failures,
    count(row_count) = 0 AS passed
FROM declared_checks LEFT JOIN quality_failures USING (model, column_name, check_name)
GROUP BY model, column_name, check_name
