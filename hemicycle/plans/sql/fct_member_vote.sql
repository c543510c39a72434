-- uses: stg_votes dim_decision bridge_party_membership
SELECT vote_id, decision_id, member_id, party_id,
    (
        SELECT min(m.party_id) FROM bridge_party_membership m
        WHERE m.member_id = v.member_id
            AND d.decided_on BETWEEN m.valid_from AND coalesce(m.valid_until, 'infinity')
    ) AS seat_party_id,
    decided_on, vote, is_mistake
FROM stg_votes v JOIN dim_decision d USING (decision_id)
WHERE member_id IS NOT NULL
