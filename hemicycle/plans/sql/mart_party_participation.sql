-- uses: int_party_votes_keyed
SELECT term_id, month_start, party, count(*) AS decisions,
    count(*) FILTER (vote <> 'not_voted') AS took_part,
    count(*) FILTER (vote = 'not_voted') AS not_voted,
    count(*) FILTER (is_mistake) AS declared_mistakes, max(party_size) AS seats
FROM int_party_votes_keyed GROUP BY ALL
