SELECT day::DATE AS date_day, date_trunc('month', day)::DATE AS month_start,
    CASE WHEN day >= '2025-11-12' THEN 2025 WHEN day >= '2023-12-06' THEN 2023 ELSE 2021
        END::BIGINT AS term_id
FROM generate_series(DATE '2021-03-31', DATE '2027-09-28', INTERVAL 1 DAY) days(day)
