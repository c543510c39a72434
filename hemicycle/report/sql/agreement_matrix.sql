-- uses: term_agreement
SELECT term_id, party_a AS a, party_b AS b, share, both_voted, same_vote FROM term_agreement
UNION ALL
SELECT term_id, party_b, party_a, share, both_voted, same_vote FROM term_agreement
