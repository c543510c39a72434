-- uses: dim_decision dim_date fct_member_vote bridge_party_membership
WITH seated AS (
    SELECT DISTINCT term_id, member_id, decision_id
    FROM dim_decision
    JOIN dim_date ON date_day = decided_on
    JOIN bridge_party_membership
        ON valid_from <= decided_on AND decided_on <= coalesce(valid_until, decided_on)
    WHERE vote_method = 'roll_call' AND member_id IS NOT NULL
        AND decision_id IN (SELECT decision_id FROM fct_member_vote)
), judged AS (
    SELECT term_id, member_id,
        CASE WHEN bool_or(vote IN ('for', 'against')) THEN 'took_part'
            WHEN bool_or(vote = 'not_voted') THEN 'not_voted'
            WHEN count(vote_id) > 0 THEN 'unreadable' ELSE 'unrecorded' END AS kind
    FROM seated LEFT JOIN fct_member_vote USING (member_id, decision_id)
    GROUP BY term_id, member_id, decision_id
)
SELECT term_id, member_id, count(*) AS roll_calls,
    count(*) FILTER (kind = 'took_part') AS took_part,
    count(*) FILTER (kind = 'not_voted') AS not_voted,
    count(*) FILTER (kind = 'unreadable') AS unreadable,
    count(*) FILTER (kind = 'unrecorded') AS unrecorded
FROM judged GROUP BY ALL
