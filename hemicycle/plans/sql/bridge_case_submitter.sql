-- uses: stg_case_actors live_cases
SELECT case_actor_id, case_id, member_id, party_id, actor_name, actor_party,
    MAP {'Indiener': 'submitter', 'Medeindiener': 'co_submitter'}[relation_nl] AS relation
FROM stg_case_actors SEMI JOIN live_cases ON id = case_id
WHERE relation IS NOT NULL
