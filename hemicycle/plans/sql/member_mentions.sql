-- uses: bridge_party_membership live_votes live_case_actors
SELECT persoon_id AS member_id, max(actor_naam) AS name_elsewhere
FROM (
    SELECT persoon_id, actor_naam FROM live_votes
    UNION SELECT persoon_id, actor_naam FROM live_case_actors
    UNION SELECT member_id, NULL FROM bridge_party_membership
) WHERE persoon_id IS NOT NULL GROUP BY ALL
