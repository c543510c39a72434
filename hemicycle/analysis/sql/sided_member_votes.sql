-- uses: fct_member_vote calendar_days
SELECT * FROM fct_member_vote JOIN calendar_days ON date_day = decided_on WHERE vote <> 'not_voted'
