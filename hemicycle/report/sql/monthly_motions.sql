-- uses: decided_cases
SELECT month_start, row_number() OVER (ORDER BY month_start) AS month_no,
    strftime(month_start, '%b %Y') AS label, count(*) FILTER (outcome = 'accepted') AS accepted,
    count(*) FILTER (outcome = 'rejected') AS rejected
FROM decided_cases WHERE case_type = 'motion' GROUP BY month_start
