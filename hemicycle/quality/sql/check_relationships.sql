-- uses: bridge_party_membership bridge_decision_case bridge_case_submitter fct_party_vote
-- uses: fct_member_vote dim_decision dim_date dim_member dim_party dim_case dim_term
SELECT * FROM (
    SELECT 'bridge_party_membership', 'member_id', 'dim_member',
        count(c.member_id), count(DISTINCT c.member_id)
    FROM bridge_party_membership c ANTI JOIN dim_member p ON p.member_id = c.member_id
    UNION ALL
    SELECT 'bridge_party_membership', 'party_id', 'dim_party',
        count(c.party_id), count(DISTINCT c.party_id)
    FROM bridge_party_membership c ANTI JOIN dim_party p ON p.party_id = c.party_id
    UNION ALL
    SELECT 'bridge_decision_case', 'decision_id', 'dim_decision',
        count(c.decision_id), count(DISTINCT c.decision_id)
    FROM bridge_decision_case c ANTI JOIN dim_decision p ON p.decision_id = c.decision_id
    UNION ALL
    SELECT 'bridge_decision_case', 'case_id', 'dim_case',
        count(c.case_id), count(DISTINCT c.case_id)
    FROM bridge_decision_case c ANTI JOIN dim_case p ON p.case_id = c.case_id
    UNION ALL
    SELECT 'bridge_case_submitter', 'case_id', 'dim_case',
        count(c.case_id), count(DISTINCT c.case_id)
    FROM bridge_case_submitter c ANTI JOIN dim_case p ON p.case_id = c.case_id
    UNION ALL
    SELECT 'bridge_case_submitter', 'member_id', 'dim_member',
        count(c.member_id), count(DISTINCT c.member_id)
    FROM bridge_case_submitter c ANTI JOIN dim_member p ON p.member_id = c.member_id
    UNION ALL
    SELECT 'bridge_case_submitter', 'party_id', 'dim_party',
        count(c.party_id), count(DISTINCT c.party_id)
    FROM bridge_case_submitter c ANTI JOIN dim_party p ON p.party_id = c.party_id
    UNION ALL
    SELECT 'fct_party_vote', 'decision_id', 'dim_decision',
        count(c.decision_id), count(DISTINCT c.decision_id)
    FROM fct_party_vote c ANTI JOIN dim_decision p ON p.decision_id = c.decision_id
    UNION ALL
    SELECT 'fct_party_vote', 'party_id', 'dim_party',
        count(c.party_id), count(DISTINCT c.party_id)
    FROM fct_party_vote c ANTI JOIN dim_party p ON p.party_id = c.party_id
    UNION ALL
    SELECT 'fct_member_vote', 'decision_id', 'dim_decision',
        count(c.decision_id), count(DISTINCT c.decision_id)
    FROM fct_member_vote c ANTI JOIN dim_decision p ON p.decision_id = c.decision_id
    UNION ALL
    SELECT 'fct_member_vote', 'member_id', 'dim_member',
        count(c.member_id), count(DISTINCT c.member_id)
    FROM fct_member_vote c ANTI JOIN dim_member p ON p.member_id = c.member_id
    UNION ALL
    SELECT 'fct_member_vote', 'party_id', 'dim_party',
        count(c.party_id), count(DISTINCT c.party_id)
    FROM fct_member_vote c ANTI JOIN dim_party p ON p.party_id = c.party_id
    UNION ALL
    SELECT 'fct_member_vote', 'seat_party_id', 'dim_party',
        count(c.seat_party_id), count(DISTINCT c.seat_party_id)
    FROM fct_member_vote c ANTI JOIN dim_party p ON p.party_id = c.seat_party_id
    UNION ALL
    SELECT 'dim_decision', 'decided_on', 'dim_date',
        count(c.decided_on), count(DISTINCT c.decided_on)
    FROM dim_decision c ANTI JOIN dim_date p ON p.date_day = c.decided_on
    UNION ALL
    SELECT 'dim_date', 'term_id', 'dim_term',
        count(c.term_id), count(DISTINCT c.term_id)
    FROM dim_date c ANTI JOIN dim_term p ON p.term_id = c.term_id
) counts(model, column_name, parent, failures, missing_keys)
