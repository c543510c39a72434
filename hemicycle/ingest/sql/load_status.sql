-- uses: log_sizes table_ages
SELECT entity, row_count AS raw_rows, checkpoint_token, last_run_at, age_days,
    if(checkpoint_token IS NULL, 'not_bootstrapped', 'ready') AS state
FROM log_sizes LEFT JOIN table_ages USING (table_name)
LEFT JOIN (
    SELECT entity, max(resume_token) AS checkpoint_token, max(recorded_at) AS last_run_at
    FROM load_journal WHERE kind = 'checkpoint' GROUP BY entity
) USING (entity)
