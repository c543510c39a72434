-- uses: live_case_actors
SELECT id AS case_actor_id, zaak_id AS case_id, persoon_id AS member_id, fractie_id AS party_id,
    commissie_id AS committee_id, actor_naam AS actor_name, actor_fractie AS actor_party,
    actor_afkorting AS actor_abbreviation, functie AS actor_role, relatie AS relation_nl,
    source_updated
FROM live_case_actors
