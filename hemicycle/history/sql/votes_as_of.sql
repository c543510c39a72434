SELECT * EXCLUDE (deleted, api_updated, origin, batch_id, loaded_at)
FROM (
    SELECT * FROM stemming_changes
    WHERE (source_updated > TIMESTAMPTZ '2026-01-01 00:00:00+00') IS NOT TRUE
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id
        ORDER BY source_updated DESC NULLS LAST, resume_token DESC NULLS LAST, loaded_at DESC
    )
) WHERE NOT deleted
