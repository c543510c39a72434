-- uses: stg_votes stg_decisions stg_agenda_items stg_sittings stg_cases stg_case_actors
-- uses: stg_members stg_parties stg_party_seats stg_seat_assignments dim_term dim_date dim_party
-- uses: dim_member dim_case dim_decision bridge_party_membership bridge_case_submitter
-- uses: fct_party_vote fct_member_vote int_party_votes_keyed
SELECT *, count(*) AS occurrences
FROM (
    SELECT 'stg_votes', 'vote_id', vote_id::TEXT FROM stg_votes
    UNION ALL
    SELECT 'stg_decisions', 'decision_id', decision_id::TEXT FROM stg_decisions
    UNION ALL
    SELECT 'stg_agenda_items', 'agenda_item_id', agenda_item_id::TEXT FROM stg_agenda_items
    UNION ALL
    SELECT 'stg_sittings', 'sitting_id', sitting_id::TEXT FROM stg_sittings
    UNION ALL
    SELECT 'stg_cases', 'case_id', case_id::TEXT FROM stg_cases
    UNION ALL
    SELECT 'stg_case_actors', 'case_actor_id', case_actor_id::TEXT FROM stg_case_actors
    UNION ALL
    SELECT 'stg_members', 'member_id', member_id::TEXT FROM stg_members
    UNION ALL
    SELECT 'stg_parties', 'party_id', party_id::TEXT FROM stg_parties
    UNION ALL
    SELECT 'stg_party_seats', 'seat_id', seat_id::TEXT FROM stg_party_seats
    UNION ALL
    SELECT 'stg_seat_assignments', 'assignment_id', assignment_id::TEXT FROM stg_seat_assignments
    UNION ALL
    SELECT 'dim_term', 'term_id', term_id::TEXT FROM dim_term
    UNION ALL
    SELECT 'dim_date', 'date_day', date_day::TEXT FROM dim_date
    UNION ALL
    SELECT 'dim_party', 'party_id', party_id::TEXT FROM dim_party
    UNION ALL
    SELECT 'dim_member', 'member_id', member_id::TEXT FROM dim_member
    UNION ALL
    SELECT 'dim_case', 'case_id', case_id::TEXT FROM dim_case
    UNION ALL
    SELECT 'dim_decision', 'decision_id', decision_id::TEXT FROM dim_decision
    UNION ALL
    SELECT 'bridge_party_membership', 'assignment_id', assignment_id::TEXT
    FROM bridge_party_membership
    UNION ALL
    SELECT 'bridge_case_submitter', 'case_actor_id', case_actor_id::TEXT FROM bridge_case_submitter
    UNION ALL
    SELECT 'fct_party_vote', 'vote_id', vote_id::TEXT FROM fct_party_vote
    UNION ALL
    SELECT 'fct_member_vote', 'vote_id', vote_id::TEXT FROM fct_member_vote
    UNION ALL
    SELECT 'int_party_votes_keyed', 'vote_id', vote_id::TEXT FROM int_party_votes_keyed
    UNION ALL
    SELECT 'dim_party', 'abbreviation', abbreviation::TEXT FROM dim_party
    UNION ALL
    SELECT 'dim_member', 'member_number', member_number::TEXT FROM dim_member
    UNION ALL
    SELECT 'dim_case', 'number', number::TEXT FROM dim_case
) cells(model, column_name, value)
WHERE value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
