-- uses: fct_party_vote fct_member_vote live_votes
SELECT
    (SELECT count(DISTINCT decision_id) FROM fct_party_vote) AS decisions_voted,
    (SELECT count(*) FROM fct_party_vote) AS party_votes,
    (SELECT count(DISTINCT decision_id) FROM fct_member_vote) AS roll_call_decisions,
    (SELECT count(*) FROM fct_member_vote) AS member_votes,
    (SELECT min(decided_on) FROM fct_party_vote) AS first_vote_on,
    (SELECT max(decided_on) FROM fct_party_vote) AS last_vote_on,
    (SELECT timezone('Europe/Amsterdam', max(source_updated))::DATE FROM live_votes)
        AS latest_source_change_on
