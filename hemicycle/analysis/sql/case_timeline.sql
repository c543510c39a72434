-- uses: bridge_decision_case dim_case dim_decision
SELECT case_id, case_type, started_on, count(DISTINCT decision_id) AS decisions,
    min(decided_on) AS first_decided_on, max(decided_on) AS last_decided_on,
    last(outcome ORDER BY decided_on, decision_id) FILTER (outcome IS NOT NULL) AS final_outcome,
    max(decided_on) FILTER (outcome IS NOT NULL) - started_on AS days_to_outcome
FROM dim_case LEFT JOIN bridge_decision_case USING (case_id)
LEFT JOIN dim_decision USING (decision_id)
GROUP BY case_id, case_type, started_on
