-- uses: live_decisions
SELECT id AS decision_id, agendapunt_id AS agenda_item_id, stemmings_soort AS vote_method_nl,
    besluit_soort AS decision_type_nl, besluit_tekst AS decision_text, opmerking AS remark, status,
    agendapunt_zaak_besluit_volgorde AS position_in_agenda_item, zaak_ids AS case_ids,
    source_updated
FROM live_decisions
