-- uses: live_votes
SELECT besluit_id AS decision_id, count(*) AS votes,
    coalesce(sum(seats) FILTER (soort = 'Voor'), 0)::BIGINT AS seats_for,
    coalesce(sum(seats) FILTER (soort = 'Tegen'), 0)::BIGINT AS seats_against,
    coalesce(sum(seats) FILTER (soort = 'Niet deelgenomen'), 0)::BIGINT AS seats_not_voted
FROM (SELECT *, if(persoon_id IS NULL, fractie_grootte, 1) AS seats FROM live_votes)
WHERE besluit_id IS NOT NULL GROUP BY ALL
