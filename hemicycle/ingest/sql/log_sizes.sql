-- uses: all_log_rows
SELECT entity, table_name, count(id) AS row_count
FROM (VALUES
    ('Stemming', 'stemming_changes'), ('Besluit', 'besluit_changes'),
    ('Agendapunt', 'agendapunt_changes'), ('Activiteit', 'activiteit_changes'),
    ('Zaak', 'zaak_changes'), ('ZaakActor', 'zaak_actor_changes'),
    ('Persoon', 'persoon_changes'), ('Fractie', 'fractie_changes'),
    ('FractieZetel', 'fractie_zetel_changes'),
    ('FractieZetelPersoon', 'fractie_zetel_persoon_changes')
) logs(entity, table_name) LEFT JOIN all_log_rows USING (entity)
GROUP BY ALL
