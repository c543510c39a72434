-- uses: live_decisions dim_decision
SELECT decision_id, unnest(zaak_ids) AS case_id
FROM live_decisions JOIN dim_decision ON decision_id = id
