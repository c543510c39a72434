-- uses: live_votes
SELECT id AS vote_id, besluit_id AS decision_id, persoon_id AS member_id, fractie_id AS party_id,
    MAP {'Voor': 'for', 'Tegen': 'against', 'Niet deelgenomen': 'not_voted'}[soort] AS vote,
    soort AS vote_nl, fractie_grootte AS party_size, actor_naam AS actor_name,
    actor_fractie AS actor_party, vergissing AS is_mistake, source_updated
FROM live_votes
