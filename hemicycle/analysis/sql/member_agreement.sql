-- uses: sided_member_votes
SELECT term_id, x.member_id AS member_a, y.member_id AS member_b, count(*) AS both_voted,
    count(*) FILTER (x.vote = y.vote) AS same_vote,
    CASE WHEN both_voted >= 20 THEN floor(same_vote * 10000 / both_voted + 0.5) / 10000 END AS share
FROM sided_member_votes x JOIN sided_member_votes y USING (decision_id, term_id)
WHERE x.member_id < y.member_id GROUP BY term_id, member_a, member_b
