-- uses: mart_party_agreement
SELECT term_id, party_a, party_b, sum(decisions_both_voted)::BIGINT AS both_voted,
    sum(decisions_same_vote)::BIGINT AS same_vote,
    CASE WHEN both_voted >= 20 THEN floor(same_vote * 10000 / both_voted + 0.5) / 10000 END AS share
FROM mart_party_agreement GROUP BY term_id, party_a, party_b
