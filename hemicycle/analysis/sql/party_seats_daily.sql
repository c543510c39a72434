-- uses: bridge_party_membership fct_party_vote calendar_days
SELECT date_day, party_id, coalesce(members, 0) AS seated, count(vote_id) AS party_votes,
    count(*) FILTER (party_size <> coalesce(members, 0)) AS size_mismatches
FROM (
    SELECT date_day, party_id, count(DISTINCT member_id) AS members
    FROM calendar_days JOIN bridge_party_membership
        ON date_day BETWEEN valid_from AND coalesce(valid_until, 'infinity')
    WHERE member_id IS NOT NULL GROUP BY ALL
) FULL JOIN (SELECT *, decided_on AS date_day FROM fct_party_vote) USING (date_day, party_id)
WHERE party_id IS NOT NULL AND date_day <= '2026-09-28'
GROUP BY ALL
