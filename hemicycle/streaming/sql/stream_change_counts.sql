-- uses: all_log_rows
SELECT entity, timezone('UTC', api_updated)::DATE AS published_on, count(*) AS changes,
    count(*) FILTER (deleted) AS tombstones, max(resume_token) AS last_token
FROM (SELECT DISTINCT entity, id, resume_token, api_updated, deleted FROM all_log_rows)
WHERE resume_token IS NOT NULL GROUP BY ALL
