-- uses: fct_party_vote int_party_votes_keyed
SELECT *, count(*) AS votes
FROM (
    SELECT 'record' AS level, decision_id, party_id AS party FROM fct_party_vote
    UNION ALL
    SELECT 'abbreviation', decision_id, party FROM int_party_votes_keyed
) GROUP BY ALL HAVING votes > 1
