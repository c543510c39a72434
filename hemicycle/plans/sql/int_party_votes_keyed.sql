-- uses: fct_party_vote live_parties calendar_days
SELECT vote_id, decision_id, term_id, month_start, coalesce(afkorting, naam_nl) AS party, vote,
    party_size, is_mistake
FROM fct_party_vote JOIN live_parties ON id = party_id JOIN calendar_days ON date_day = decided_on
