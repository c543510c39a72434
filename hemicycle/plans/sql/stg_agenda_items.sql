-- uses: live_agenda_items
SELECT id AS agenda_item_id, activiteit_id AS sitting_id, nummer AS number, onderwerp AS subject,
    aanvangstijd AS starts_at, eindtijd AS ends_at, volgorde AS position, rubriek AS section,
    status, source_updated
FROM live_agenda_items
