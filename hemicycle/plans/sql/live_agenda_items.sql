SELECT * FROM (
    SELECT * FROM agendapunt_changes
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id
        ORDER BY source_updated DESC NULLS LAST, resume_token DESC NULLS LAST, loaded_at DESC
    )
) WHERE NOT deleted
