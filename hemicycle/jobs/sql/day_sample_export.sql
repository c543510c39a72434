-- uses: all_log_rows
WITH sittings AS (
    SELECT id FROM activiteit_changes WHERE timezone('Europe/Amsterdam', datum)::DATE = '2026-06-02'
),
items AS (SELECT id FROM agendapunt_changes WHERE activiteit_id IN (FROM sittings)),
decisions AS (SELECT id FROM besluit_changes WHERE agendapunt_id IN (FROM items)),
votes AS (SELECT id FROM stemming_changes WHERE besluit_id IN (FROM decisions)),
cases AS (SELECT unnest(zaak_ids) FROM besluit_changes WHERE id IN (FROM decisions)),
actors AS (SELECT id FROM zaak_actor_changes WHERE zaak_id IN (FROM cases)),
assignments AS (
    SELECT id FROM fractie_zetel_persoon_changes
    WHERE tot_en_met IS NULL OR van >= TIMESTAMPTZ '2021-01-01 00:00:00+00'
        OR tot_en_met >= TIMESTAMPTZ '2021-01-01 00:00:00+00'
),
persons AS (
    SELECT persoon_id FROM fractie_zetel_persoon_changes WHERE id IN (FROM assignments)
    UNION SELECT persoon_id FROM stemming_changes WHERE id IN (FROM votes)
    UNION SELECT persoon_id FROM zaak_actor_changes WHERE id IN (FROM actors)
)
SELECT entity, id, count(*) AS versions FROM all_log_rows
WHERE CASE entity
    WHEN 'Activiteit' THEN id IN (FROM sittings)
    WHEN 'Agendapunt' THEN id IN (FROM items)
    WHEN 'Besluit' THEN id IN (FROM decisions)
    WHEN 'Stemming' THEN id IN (FROM votes)
    WHEN 'Zaak' THEN id IN (FROM cases)
    WHEN 'ZaakActor' THEN id IN (FROM actors)
    WHEN 'FractieZetelPersoon' THEN id IN (FROM assignments)
    WHEN 'Persoon' THEN id IN (FROM persons)
    ELSE true END
GROUP BY ALL
