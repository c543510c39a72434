-- uses: all_log_rows
SELECT entity, id, source_updated, resume_token, origin, batch_id, loaded_at
FROM (
    SELECT * FROM all_log_rows
    QUALIFY 1 = row_number() OVER (
        PARTITION BY entity, id
        ORDER BY source_updated DESC NULLS LAST, resume_token DESC NULLS LAST, loaded_at DESC
    )
) WHERE NOT deleted
