WITH runs AS (SELECT recorded_at FROM load_journal WHERE kind = 'checkpoint'),
noons AS (
    SELECT timezone('UTC', INTERVAL 12 HOUR + unnest(generate_series(
        least(timezone('UTC', min(recorded_at))::DATE, DATE '2026-09-28'),
        DATE '2026-09-28', INTERVAL 1 DAY
    ))) AS checked_at
    FROM runs
)
SELECT checked_at, recorded_at AS last_recorded_at,
    (epoch_us(checked_at) - epoch_us(recorded_at)) // 1000000 AS age_seconds,
    CASE WHEN recorded_at IS NULL OR checked_at > recorded_at + INTERVAL 54 HOUR THEN 'error'
        WHEN checked_at > recorded_at + INTERVAL 30 HOUR THEN 'warn' ELSE 'pass' END AS status
FROM noons ASOF LEFT JOIN runs ON checked_at >= recorded_at
