-- uses: log_sizes table_ages storage_budget
SELECT table_name, age_days,
    coalesce(max(age_days) OVER () >= 45, false)
        AND NOT (SELECT exceeded FROM storage_budget WHERE is_total) AS renewed,
    row_count
FROM (
    SELECT table_name, row_count FROM log_sizes
    UNION ALL SELECT 'checkpoints', count(*) FROM load_journal WHERE kind = 'checkpoint'
    UNION ALL SELECT 'storage_ledger', count(*) FROM load_journal WHERE kind = 'ledger'
) LEFT JOIN table_ages USING (table_name)
