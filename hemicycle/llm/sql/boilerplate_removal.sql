WITH lines AS (
    SELECT doc_id, source, digest, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (
        SELECT doc_id, source, md5(text) AS digest, string_split(text, chr(10)) AS parts
        FROM documents
    )
), sites AS (
    SELECT source, count(*) AS pages FROM documents GROUP BY source
), frequent AS (
    SELECT l.source, l.line
    FROM lines l JOIN sites s ON l.source IS NOT DISTINCT FROM s.source
    WHERE regexp_matches(l.line, '[^\x20\x09-\x0D]')
    GROUP BY l.source, l.line, s.pages
    HAVING (count(DISTINCT digest) >= 2 OR count(DISTINCT doc_id) >= 5)
        AND 100 * count(DISTINCT doc_id) > s.pages
), cleaned AS (
    SELECT
        doc_id,
        coalesce(string_agg(l.line, chr(10) ORDER BY line_no) FILTER (f.line IS NULL), '') AS text,
        count(f.line) AS dropped
    FROM lines l LEFT JOIN frequent f ON l.source IS NOT DISTINCT FROM f.source AND l.line = f.line
    GROUP BY doc_id
)
SELECT doc_id, d.source, c.text, coalesce(c.dropped, 0) AS n_lines_dropped
FROM documents d LEFT JOIN cleaned c USING (doc_id)
