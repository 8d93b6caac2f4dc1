SELECT
    md5(day::DATE::VARCHAR) AS date_key, day::DATE AS full_date,
    year(day)::INT AS year, quarter(day)::INT AS quarter, month(day)::INT AS month,
    week(day)::INT AS week, dayofweek(day)::INT AS day_of_week, isodow(day) > 5 AS is_weekend
FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS days(day)
