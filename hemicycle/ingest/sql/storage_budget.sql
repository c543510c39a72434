SELECT *, round(bytes / 100000) / 10 AS mb,
    bool_or(is_total AND bytes >= 8589934592) OVER () AS exceeded
FROM (
    SELECT grouping(step) = 1 AS is_total, step, count(*) AS jobs,
        coalesce(sum(bytes_written), 0)::BIGINT AS bytes
    FROM load_journal WHERE kind = 'ledger' GROUP BY ROLLUP (step)
)
