-- uses: stg_case_actors dim_case
SELECT case_actor_id, a.case_id,
    if(relation_nl = 'Indiener', 'submitter', 'co_submitter') AS relation, actor_party,
    CASE WHEN c.case_id IS NOT NULL THEN 'matched' WHEN a.case_id IS NULL THEN 'no_case'
        WHEN a.case_id IN (SELECT id FROM zaak_changes) THEN 'case_deleted'
        ELSE 'waiting' END AS state,
    case_type
FROM stg_case_actors a LEFT JOIN dim_case c ON c.case_id = a.case_id
WHERE relation_nl IN ('Indiener', 'Medeindiener')
