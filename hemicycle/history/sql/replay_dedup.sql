SELECT *, count(*) OVER (PARTITION BY id, source_updated) AS copies
FROM stemming_changes
QUALIFY 1 = row_number() OVER (
    PARTITION BY id, source_updated
    ORDER BY resume_token DESC NULLS LAST, loaded_at DESC
)
