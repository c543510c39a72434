-- uses: replay_dedup
SELECT id, row_number() OVER w AS version_no, source_updated AS recorded_from,
    lead(source_updated) OVER w AS recorded_until,
    lead(if(deleted, 'delete', 'update')) OVER w AS ended_by,
    besluit_id, fractie_id, persoon_id, soort, vergissing
FROM replay_dedup
WINDOW w AS (PARTITION BY id ORDER BY source_updated NULLS FIRST)
QUALIFY NOT deleted
