-- uses: agreement_matrix term_participation
WITH RECURSIVE reach(term_id, party, other) AS (
    SELECT term_id, party, party FROM term_participation
    UNION
    SELECT term_id, party, b FROM reach JOIN agreement_matrix USING (term_id)
    WHERE a = other AND both_voted >= 20 AND same_vote >= 0.85 * both_voted
)
SELECT term_id, party, bloc, count(*) OVER w AS bloc_size, (sum(seats) OVER w)::BIGINT AS bloc_seats
FROM (SELECT term_id, party, min(other) AS bloc FROM reach GROUP BY ALL)
JOIN term_participation USING (term_id, party)
WINDOW w AS (PARTITION BY term_id, bloc)
