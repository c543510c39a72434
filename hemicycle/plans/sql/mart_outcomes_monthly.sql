-- uses: decided_cases
SELECT term_id, month_start, case_type, count(*) FILTER (outcome = 'accepted') AS accepted,
    count(*) FILTER (outcome = 'rejected') AS rejected
FROM decided_cases GROUP BY ALL
