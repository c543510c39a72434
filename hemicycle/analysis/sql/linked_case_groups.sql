-- uses: bridge_decision_case dim_case
WITH RECURSIVE links AS (FROM bridge_decision_case SEMI JOIN dim_case USING (case_id)),
reach(case_id, other) AS (
    SELECT case_id, case_id FROM dim_case
    UNION
    SELECT y.case_id, other FROM reach JOIN links x USING (case_id) JOIN links y USING (decision_id)
    WHERE other < y.case_id
),
members AS (SELECT case_id, min(other) AS group_id FROM reach GROUP BY case_id)
SELECT * FROM members JOIN (
    SELECT group_id, count(DISTINCT case_id) AS group_cases,
        count(DISTINCT decision_id) AS group_decisions
    FROM members LEFT JOIN links USING (case_id) GROUP BY group_id
) USING (group_id)
