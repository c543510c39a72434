-- uses: all_log_rows
WITH landed AS (
    SELECT *, EXISTS (
        FROM load_journal j
        WHERE j.kind = 'checkpoint' AND j.entity = r.entity AND j.batch_id = r.batch_id
    ) AS closed
    FROM all_log_rows r WHERE origin = 'feed'
)
SELECT entity, batch_id, count(*) AS row_count, min(resume_token) AS first_token,
    max(resume_token) AS last_token,
    CASE WHEN closed THEN 'committed' WHEN bool_and(safe) THEN 'replayed' ELSE 'open' END AS state
FROM (
    SELECT *, EXISTS (
        FROM landed c WHERE c.closed AND c.entity = l.entity AND c.resume_token = l.resume_token
    ) AS safe
    FROM landed l
) GROUP BY entity, batch_id, closed
