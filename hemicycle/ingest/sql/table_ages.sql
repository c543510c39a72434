SELECT table_name, floor((
    epoch_us(TIMESTAMPTZ '2026-09-28 06:00:00+00')
    - epoch_us(coalesce(max(recorded_at) FILTER (step = 'renew'), min(recorded_at)))
) / 86400e6)::BIGINT AS age_days
FROM load_journal WHERE kind = 'ledger' GROUP BY table_name
