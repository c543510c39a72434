-- uses: stg_case_actors live_cases
SELECT case_actor_id, case_id, relation_nl, source_updated FROM stg_case_actors
WHERE relation_nl IN ('Indiener', 'Medeindiener') AND case_id NOT IN (SELECT id FROM live_cases)
