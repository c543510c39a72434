-- uses: check_unique check_accepted_values check_not_null check_relationships
-- uses: check_one_vote_per_party check_party_seats_fit check_roll_call_fits check_actor_has_case
-- uses: check_member_has_seat check_party_active mart_party_agreement mart_overview
SELECT check_name, severity, failures::BIGINT AS failures,
    if(failures = 0, 'pass', severity) AS status,
    bool_and(failures = 0 OR severity = 'warn') OVER () AS build_ok
FROM (
    SELECT 'unique', 'error', count(*) FROM check_unique
        WHERE column_name NOT IN ('abbreviation', 'member_number', 'number')
    UNION ALL SELECT 'accepted_values', 'error', count(*) FROM check_accepted_values
        WHERE NOT starts_with(model, 'stg_')
    UNION ALL SELECT 'not_null', 'error', sum(failures) FROM check_not_null
    UNION ALL SELECT 'relationships', 'error', sum(failures) FROM check_relationships
    UNION ALL SELECT 'one_vote_per_party', 'error', count(*) FROM check_one_vote_per_party
        WHERE level = 'record'
    UNION ALL SELECT 'one_vote_per_party_key', 'error', count(*) FROM check_one_vote_per_party
        WHERE level = 'abbreviation'
    UNION ALL SELECT 'party_seats_fit', 'error', count(*) FROM check_party_seats_fit
    UNION ALL SELECT 'roll_call_fits', 'error', count(*) FROM check_roll_call_fits
    UNION ALL SELECT 'agreement_counts', 'error', count(*) FROM mart_party_agreement
        WHERE decisions_both_voted < decisions_same_vote
    UNION ALL SELECT 'single_row', 'error', (count(*) <> 1)::INT FROM mart_overview
    UNION ALL SELECT 'actor_has_case', 'warn', count(*) FROM check_actor_has_case
    UNION ALL SELECT 'member_has_seat', 'warn', count(*) FROM check_member_has_seat
    UNION ALL SELECT 'party_active', 'warn', count(*) FROM check_party_active
) checks(check_name, severity, failures)
