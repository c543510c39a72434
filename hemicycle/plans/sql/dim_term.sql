SELECT * FROM (VALUES
    (2021, DATE '2021-03-17', DATE '2021-03-31', DATE '2023-12-05'),
    (2023, DATE '2023-11-22', DATE '2023-12-06', DATE '2025-11-11'),
    (2025, DATE '2025-10-29', DATE '2025-11-12', NULL)
) terms(term_id, election_date, installed_on, ended_on)
