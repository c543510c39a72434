-- uses: live_assignments
SELECT id AS assignment_id, fractie_zetel_id AS seat_id, persoon_id AS member_id,
    functie AS seat_role, van AS valid_from, tot_en_met AS valid_until, source_updated
FROM live_assignments
