-- uses: stg_cases
SELECT case_id, number, case_type_nl,
    coalesce(MAP {
        'Motie': 'motion', 'Amendement': 'amendment', 'Wetgeving': 'bill',
        'Initiatiefwetgeving': 'private_member_bill', 'Begroting': 'budget'
    }[case_type_nl], 'other') AS case_type,
    title, subject, status, timezone('Europe/Amsterdam', started_at)::DATE AS started_on,
    parliamentary_year, is_closed, current_stage
FROM stg_cases
