SELECT entity,
    row_number() OVER (
        PARTITION BY entity ORDER BY recorded_at DESC, resume_token DESC NULLS LAST,
            mode DESC NULLS LAST, batch_id DESC NULLS LAST
    ) AS recency,
    resume_token, mode, batch_id, recorded_at
FROM load_journal WHERE kind = 'checkpoint' QUALIFY recency <= 20
