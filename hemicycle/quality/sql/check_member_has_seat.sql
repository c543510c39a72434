-- uses: fct_member_vote
SELECT vote_id, member_id, decided_on FROM fct_member_vote WHERE seat_party_id IS NULL
