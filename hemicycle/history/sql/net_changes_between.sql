-- uses: live_decisions
SELECT coalesce(o.id, n.id) AS id,
    CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete'
        ELSE 'update' END AS change,
    [name FOR name IN [
        'agendapunt_id', 'agendapunt_zaak_besluit_volgorde', 'besluit_soort', 'besluit_tekst',
        'opmerking', 'status', 'stemmings_soort', 'zaak_ids'
    ] IF o.id = n.id AND (to_json(o) -> name) <> (to_json(n) -> name)] AS changed_columns,
    o.source_updated AS old_updated, n.source_updated AS new_updated
FROM (
    SELECT * FROM (
        SELECT * FROM besluit_changes
        WHERE loaded_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
        QUALIFY 1 = row_number() OVER (
            PARTITION BY id
            ORDER BY source_updated DESC NULLS LAST, resume_token DESC NULLS LAST, loaded_at DESC
        )
    ) WHERE NOT deleted
) o FULL JOIN live_decisions n ON n.id = o.id
WHERE change <> 'update' OR changed_columns <> []
