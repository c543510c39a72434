-- uses: bridge_case_submitter bridge_decision_case dim_case dim_decision calendar_days
SELECT term_id, s.actor_party AS submitter_party, c.actor_party AS cosigner_party,
    count(DISTINCT case_id) AS cases,
    count(DISTINCT case_id) FILTER (case_id IN (
        SELECT case_id FROM bridge_decision_case JOIN dim_decision USING (decision_id)
        WHERE outcome = 'accepted'
    )) AS cases_accepted
FROM bridge_case_submitter s JOIN bridge_case_submitter c USING (case_id)
JOIN dim_case USING (case_id) JOIN calendar_days ON date_day = started_on
WHERE s.relation = 'submitter' AND c.relation = 'co_submitter'
    AND s.actor_party IS NOT NULL AND c.actor_party IS NOT NULL
GROUP BY ALL
