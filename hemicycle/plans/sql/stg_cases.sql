-- uses: live_cases
SELECT id AS case_id, nummer AS number, soort AS case_type_nl, titel AS title,
    citeertitel AS citation_title, status, onderwerp AS subject, gestart_op AS started_at,
    organisatie AS organisation, vergaderjaar AS parliamentary_year, volgnummer AS sequence_number,
    afgedaan AS is_closed, huidige_behandelstatus AS current_stage, source_updated
FROM live_cases
