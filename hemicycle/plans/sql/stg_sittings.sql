-- uses: live_sittings
SELECT id AS sitting_id, soort AS sitting_type_nl, nummer AS number, onderwerp AS subject,
    datum_soort AS date_kind, datum AS sitting_at, aanvangstijd AS starts_at, eindtijd AS ends_at,
    besloten AS is_closed_session, status, vergaderjaar AS parliamentary_year, kamer AS chamber,
    voortouwnaam AS lead_committee, voortouwafkorting AS lead_committee_abbreviation,
    source_updated
FROM live_sittings
