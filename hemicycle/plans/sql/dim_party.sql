-- uses: stg_parties
SELECT party_id, abbreviation, name_nl, name_en, seats AS seats_now,
    timezone('Europe/Amsterdam', active_from)::DATE AS active_from,
    timezone('Europe/Amsterdam', active_until)::DATE AS active_until
FROM stg_parties
