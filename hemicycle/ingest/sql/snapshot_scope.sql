-- uses: live_votes live_decisions live_agenda_items live_sittings live_cases live_case_actors
-- uses: staging_current_state
WITH sittings AS (FROM live_sittings WHERE datum >= TIMESTAMPTZ '2021-03-31 00:00:00+00'),
items AS (FROM live_agenda_items WHERE activiteit_id IN (SELECT id FROM sittings)),
decisions AS (FROM live_decisions WHERE agendapunt_id IN (SELECT id FROM items)),
cases AS (
    FROM live_cases
    WHERE gestart_op >= TIMESTAMPTZ '2021-03-31 00:00:00+00'
        OR id IN (SELECT unnest(zaak_ids) FROM decisions)
)
SELECT entity, id, source_updated FROM staging_current_state
WHERE entity IN ('Persoon', 'Fractie', 'FractieZetel', 'FractieZetelPersoon')
UNION ALL SELECT 'Activiteit', id, source_updated FROM sittings
UNION ALL SELECT 'Agendapunt', id, source_updated FROM items
UNION ALL SELECT 'Besluit', id, source_updated FROM decisions
UNION ALL SELECT 'Zaak', id, source_updated FROM cases
UNION ALL SELECT 'Stemming', id, source_updated FROM live_votes
    WHERE besluit_id IN (SELECT id FROM decisions)
UNION ALL SELECT 'ZaakActor', id, source_updated FROM live_case_actors
    WHERE zaak_id IN (SELECT id FROM cases)
