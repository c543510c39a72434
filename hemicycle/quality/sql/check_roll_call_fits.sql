-- uses: fct_member_vote
SELECT decision_id, count(*) AS votes, count(DISTINCT member_id) AS members FROM fct_member_vote
GROUP BY ALL HAVING votes > least(members, 150)
