-- uses: int_party_votes_keyed
SELECT term_id, month_start, x.party AS party_a, y.party AS party_b,
    count(*) AS decisions_both_voted, count(*) FILTER (x.vote = y.vote) AS decisions_same_vote
FROM int_party_votes_keyed x JOIN int_party_votes_keyed y USING (decision_id, term_id, month_start)
WHERE x.party < y.party AND x.vote <> 'not_voted' AND y.vote <> 'not_voted'
GROUP BY ALL
