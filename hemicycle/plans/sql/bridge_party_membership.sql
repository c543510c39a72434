-- uses: live_assignments live_seats
SELECT a.id AS assignment_id, a.persoon_id AS member_id, s.fractie_id AS party_id,
    a.functie AS seat_role, timezone('Europe/Amsterdam', a.van)::DATE AS valid_from,
    timezone('Europe/Amsterdam', a.tot_en_met)::DATE AS valid_until
FROM live_assignments a JOIN live_seats s ON s.id = a.fractie_zetel_id
WHERE (a.tot_en_met < TIMESTAMPTZ '2021-03-31 00:00:00+02') IS NOT TRUE
