-- uses: stg_votes dim_member bridge_party_membership bridge_decision_case fct_party_vote
-- uses: fct_member_vote int_party_votes_keyed mart_party_participation
SELECT model, column_name, rows_checked, rows_checked - filled AS failures
FROM (
    SELECT 'stg_votes', 'vote', count(*), count(vote)
        FROM stg_votes
    UNION ALL SELECT 'dim_member', 'display_name', count(*), count(display_name)
        FROM dim_member
    UNION ALL SELECT 'bridge_party_membership', 'member_id', count(*), count(member_id)
        FROM bridge_party_membership
    UNION ALL SELECT 'bridge_party_membership', 'party_id', count(*), count(party_id)
        FROM bridge_party_membership
    UNION ALL SELECT 'bridge_party_membership', 'valid_from', count(*), count(valid_from)
        FROM bridge_party_membership
    UNION ALL SELECT 'bridge_decision_case', 'case_id', count(*), count(case_id)
        FROM bridge_decision_case
    UNION ALL SELECT 'fct_party_vote', 'party_id', count(*), count(party_id)
        FROM fct_party_vote
    UNION ALL SELECT 'fct_party_vote', 'vote', count(*), count(vote)
        FROM fct_party_vote
    UNION ALL SELECT 'fct_party_vote', 'party_size', count(*), count(party_size)
        FROM fct_party_vote
    UNION ALL SELECT 'fct_member_vote', 'vote', count(*), count(vote)
        FROM fct_member_vote
    UNION ALL SELECT 'int_party_votes_keyed', 'party', count(*), count(party)
        FROM int_party_votes_keyed
    UNION ALL SELECT 'mart_party_participation', 'party', count(*), count(party)
        FROM mart_party_participation
) counts(model, column_name, rows_checked, filled)
