SELECT entity, id, deleted, source_updated, api_updated, resume_token, origin, batch_id, loaded_at
FROM (
    SELECT 'Stemming' AS entity, * FROM stemming_changes
    UNION ALL BY NAME SELECT 'Besluit' AS entity, * FROM besluit_changes
    UNION ALL BY NAME SELECT 'Agendapunt' AS entity, * FROM agendapunt_changes
    UNION ALL BY NAME SELECT 'Activiteit' AS entity, * FROM activiteit_changes
    UNION ALL BY NAME SELECT 'Zaak' AS entity, * FROM zaak_changes
    UNION ALL BY NAME SELECT 'ZaakActor' AS entity, * FROM zaak_actor_changes
    UNION ALL BY NAME SELECT 'Persoon' AS entity, * FROM persoon_changes
    UNION ALL BY NAME SELECT 'Fractie' AS entity, * FROM fractie_changes
    UNION ALL BY NAME SELECT 'FractieZetel' AS entity, * FROM fractie_zetel_changes
    UNION ALL BY NAME SELECT 'FractieZetelPersoon' AS entity, * FROM fractie_zetel_persoon_changes
)
