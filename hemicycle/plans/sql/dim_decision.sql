-- uses: live_decisions live_agenda_items live_sittings
SELECT d.id AS decision_id, i.id AS agenda_item_id, s.id AS sitting_id,
    timezone('Europe/Amsterdam', s.datum)::DATE AS decided_on, s.vergaderjaar AS parliamentary_year,
    MAP {
        'Met handopsteken': 'show_of_hands', 'Hoofdelijk': 'roll_call',
        'Zonder stemming': 'without_vote'
    }[d.stemmings_soort] AS vote_method,
    d.besluit_soort AS decision_type_nl,
    CASE WHEN starts_with(d.besluit_soort, 'Stemmen - aangenomen') THEN 'accepted'
        WHEN starts_with(d.besluit_soort, 'Stemmen - verworpen') THEN 'rejected' END AS outcome,
    d.besluit_tekst AS decision_text, d.status
FROM live_decisions d
JOIN live_agenda_items i ON i.id = d.agendapunt_id
JOIN live_sittings s ON s.id = i.activiteit_id
WHERE s.datum >= TIMESTAMPTZ '2021-03-31 00:00:00+02'
