WITH delivered AS (
    SELECT
        entity, id, source_updated, origin, resume_token, content
    FROM (
        SELECT 'Stemming' AS entity, *, to_json(t) AS content FROM stemming_changes t
        UNION ALL BY NAME
        SELECT 'Besluit' AS entity, *, to_json(t) AS content FROM besluit_changes t
        UNION ALL BY NAME
        SELECT 'Agendapunt' AS entity, *, to_json(t) AS content FROM agendapunt_changes t
        UNION ALL BY NAME
        SELECT 'Activiteit' AS entity, *, to_json(t) AS content FROM activiteit_changes t
        UNION ALL BY NAME
        SELECT 'Zaak' AS entity, *, to_json(t) AS content FROM zaak_changes t
        UNION ALL BY NAME
        SELECT 'ZaakActor' AS entity, *, to_json(t) AS content FROM zaak_actor_changes t
        UNION ALL BY NAME
        SELECT 'Persoon' AS entity, *, to_json(t) AS content FROM persoon_changes t
        UNION ALL BY NAME
        SELECT 'Fractie' AS entity, *, to_json(t) AS content FROM fractie_changes t
        UNION ALL BY NAME
        SELECT 'FractieZetel' AS entity, *, to_json(t) AS content FROM fractie_zetel_changes t
        UNION ALL BY NAME
        SELECT 'FractieZetelPersoon' AS entity, *, to_json(t) AS content
        FROM fractie_zetel_persoon_changes t
    )
    QUALIFY 1 = row_number() OVER (
        PARTITION BY entity, id, source_updated, origin
        ORDER BY resume_token DESC NULLS LAST, loaded_at DESC
    )
)
SELECT f.entity, f.id, f.source_updated, column_name, f.resume_token
FROM delivered f
JOIN delivered s
    ON s.entity = f.entity AND s.id = f.id
        AND s.source_updated IS NOT DISTINCT FROM f.source_updated,
    unnest(json_keys(f.content)) names(column_name)
WHERE f.origin = 'feed' AND s.origin = 'snapshot'
    AND column_name NOT IN ('api_updated', 'resume_token', 'origin', 'batch_id', 'loaded_at')
    AND (f.content -> column_name) <> (s.content -> column_name)
