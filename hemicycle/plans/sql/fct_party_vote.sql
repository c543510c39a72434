-- uses: stg_votes dim_decision
SELECT vote_id, decision_id, party_id, decided_on, vote, party_size, is_mistake
FROM stg_votes JOIN dim_decision USING (decision_id)
WHERE member_id IS NULL
