-- uses: decided_cases bridge_case_submitter
SELECT term_id, submitter_party, case_type, count(*) FILTER (outcome = 'accepted') AS accepted,
    count(*) FILTER (outcome = 'rejected') AS rejected
FROM decided_cases JOIN (
    SELECT case_id, ifnull(actor_party, 'no party recorded') AS submitter_party
    FROM bridge_case_submitter WHERE relation = 'submitter' GROUP BY ALL
) USING (case_id)
GROUP BY ALL
