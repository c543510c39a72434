-- uses: fct_party_vote
SELECT decision_id, sum(party_size)::BIGINT AS seats FROM fct_party_vote
GROUP BY ALL HAVING seats > 150
