-- uses: all_log_rows
WITH changes AS (
    SELECT *,
        count(*) OVER (PARTITION BY entity, id, resume_token, source_updated) - 1 AS repeats
    FROM all_log_rows WHERE resume_token IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY entity, id, resume_token, source_updated
        ORDER BY loaded_at
    )
)
SELECT entity, date_trunc('month', timezone('UTC', loaded_at))::DATE AS load_month,
    count(*) AS changes, count(*) FILTER (deleted) AS tombstones, sum(repeats)::BIGINT AS replays,
    count(*) FILTER (source_updated < earlier) AS out_of_order,
    count(*) FILTER (source_updated = earlier) AS republished,
    count(*) FILTER (api_updated > source_updated + INTERVAL 24 HOUR) AS published_late
FROM (
    SELECT *, (
        SELECT max(p.source_updated) FROM changes p
        WHERE p.entity = c.entity AND p.id = c.id AND p.resume_token < c.resume_token
    ) AS earlier
    FROM changes c
) GROUP BY ALL
