-- uses: live_parties
SELECT id AS party_id, nummer AS party_number, afkorting AS abbreviation, naam_nl AS name_nl,
    naam_en AS name_en, aantal_zetels AS seats, datum_actief AS active_from,
    datum_inactief AS active_until, source_updated
FROM live_parties
