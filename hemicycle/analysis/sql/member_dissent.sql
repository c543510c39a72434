-- uses: sided_member_votes
SELECT term_id, seat_party_id, member_id, count(*) AS votes,
    count(*) FILTER (2 * alike <> cast_by_party) AS votes_with_line,
    count(*) FILTER (2 * alike < cast_by_party) AS dissents
FROM (
    SELECT *, count(*) OVER (PARTITION BY decision_id, seat_party_id) AS cast_by_party,
        count(*) OVER (PARTITION BY decision_id, seat_party_id, vote) AS alike
    FROM sided_member_votes WHERE seat_party_id IS NOT NULL
) GROUP BY ALL
