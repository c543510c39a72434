-- uses: stg_agenda_items stg_sittings live_decisions
SELECT i.* EXCLUDE (source_updated), s.sitting_type_nl, s.sitting_at, s.is_closed_session,
    s.parliamentary_year, s.chamber, s.lead_committee,
    (SELECT count(*) FROM live_decisions d WHERE d.agendapunt_id = i.agenda_item_id) AS decisions
FROM stg_agenda_items i LEFT JOIN stg_sittings s ON s.sitting_id = i.sitting_id
