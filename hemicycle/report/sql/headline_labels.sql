-- uses: mart_overview
SELECT figure, label
FROM (
    SELECT format('{:,}', COLUMNS('vote[ds]|decisions')), strftime(COLUMNS('_on$'), '%-d %b %Y')
    FROM mart_overview
) UNPIVOT INCLUDE NULLS (label FOR figure IN (COLUMNS(*)))
