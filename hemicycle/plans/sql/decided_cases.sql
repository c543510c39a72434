-- uses: bridge_decision_case dim_decision dim_case calendar_days
SELECT term_id, month_start, case_id, case_type, outcome
FROM bridge_decision_case JOIN dim_decision USING (decision_id) JOIN dim_case USING (case_id)
JOIN calendar_days ON date_day = decided_on
WHERE outcome IS NOT NULL
