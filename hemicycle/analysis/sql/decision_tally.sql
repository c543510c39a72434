-- uses: dim_decision fct_party_vote fct_member_vote
SELECT decision_id, decided_on, outcome,
    coalesce(sum(seats) FILTER (vote = 'for'), 0)::BIGINT AS seats_for,
    coalesce(sum(seats) FILTER (vote = 'against'), 0)::BIGINT AS seats_against,
    coalesce(sum(seats) FILTER (vote = 'not_voted'), 0)::BIGINT AS seats_not_voted,
    ['rejected', 'tied', 'accepted'][2 + sign(seats_for - seats_against)] AS tally,
    tally = outcome AS agrees
FROM dim_decision JOIN (
    SELECT decision_id, vote, party_size AS seats FROM fct_party_vote
    UNION ALL SELECT decision_id, vote, 1 FROM fct_member_vote
) USING (decision_id)
GROUP BY decision_id, decided_on, outcome
