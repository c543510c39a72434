-- uses: stg_votes stg_decisions stg_agenda_items stg_sittings stg_cases stg_case_actors
-- uses: stg_members stg_parties stg_party_seats stg_seat_assignments dim_term dim_date dim_party
-- uses: dim_member dim_case dim_decision bridge_party_membership bridge_decision_case
-- uses: bridge_case_submitter fct_party_vote fct_member_vote int_party_votes_keyed
-- uses: mart_party_agreement mart_party_participation mart_outcomes_monthly
-- uses: mart_outcomes_by_submitter mart_overview
SELECT model, layer, layer = 'marts' AS stored, row_count
FROM (
    SELECT 'stg_votes', 'staging', count(*) FROM stg_votes
    UNION ALL SELECT 'stg_decisions', 'staging', count(*) FROM stg_decisions
    UNION ALL SELECT 'stg_agenda_items', 'staging', count(*) FROM stg_agenda_items
    UNION ALL SELECT 'stg_sittings', 'staging', count(*) FROM stg_sittings
    UNION ALL SELECT 'stg_cases', 'staging', count(*) FROM stg_cases
    UNION ALL SELECT 'stg_case_actors', 'staging', count(*) FROM stg_case_actors
    UNION ALL SELECT 'stg_members', 'staging', count(*) FROM stg_members
    UNION ALL SELECT 'stg_parties', 'staging', count(*) FROM stg_parties
    UNION ALL SELECT 'stg_party_seats', 'staging', count(*) FROM stg_party_seats
    UNION ALL SELECT 'stg_seat_assignments', 'staging', count(*) FROM stg_seat_assignments
    UNION ALL SELECT 'dim_term', 'core', count(*) FROM dim_term
    UNION ALL SELECT 'dim_date', 'core', count(*) FROM dim_date
    UNION ALL SELECT 'dim_party', 'core', count(*) FROM dim_party
    UNION ALL SELECT 'dim_member', 'core', count(*) FROM dim_member
    UNION ALL SELECT 'dim_case', 'core', count(*) FROM dim_case
    UNION ALL SELECT 'dim_decision', 'core', count(*) FROM dim_decision
    UNION ALL SELECT 'bridge_party_membership', 'core', count(*) FROM bridge_party_membership
    UNION ALL SELECT 'bridge_decision_case', 'core', count(*) FROM bridge_decision_case
    UNION ALL SELECT 'bridge_case_submitter', 'core', count(*) FROM bridge_case_submitter
    UNION ALL SELECT 'fct_party_vote', 'core', count(*) FROM fct_party_vote
    UNION ALL SELECT 'fct_member_vote', 'core', count(*) FROM fct_member_vote
    UNION ALL SELECT 'int_party_votes_keyed', 'core', count(*) FROM int_party_votes_keyed
    UNION ALL SELECT 'mart_party_agreement', 'marts', count(*) FROM mart_party_agreement
    UNION ALL SELECT 'mart_party_participation', 'marts', count(*) FROM mart_party_participation
    UNION ALL SELECT 'mart_outcomes_monthly', 'marts', count(*) FROM mart_outcomes_monthly
    UNION ALL SELECT 'mart_outcomes_by_submitter', 'marts', count(*) FROM mart_outcomes_by_submitter
    UNION ALL SELECT 'mart_overview', 'marts', count(*) FROM mart_overview
) sizes(model, layer, row_count)
