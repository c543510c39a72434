-- uses: fct_party_vote dim_party
SELECT vote_id, abbreviation, active_until, decided_on
FROM fct_party_vote JOIN dim_party USING (party_id) WHERE active_until < decided_on
