-- uses: stg_votes stg_decisions dim_case dim_decision bridge_case_submitter fct_party_vote
-- uses: fct_member_vote
SELECT *, count(*) AS occurrences
FROM (
    SELECT 'stg_votes', 'vote_nl', vote_nl FROM stg_votes
    WHERE vote_nl NOT IN ('Voor', 'Tegen', 'Niet deelgenomen')
    UNION ALL
    SELECT 'stg_decisions', 'vote_method_nl', vote_method_nl FROM stg_decisions
    WHERE vote_method_nl NOT IN ('Met handopsteken', 'Hoofdelijk', 'Zonder stemming')
    UNION ALL
    SELECT 'dim_case', 'case_type', case_type FROM dim_case
    WHERE case_type NOT IN ('motion', 'amendment', 'bill', 'private_member_bill', 'budget', 'other')
    UNION ALL
    SELECT 'dim_decision', 'vote_method', vote_method FROM dim_decision
    WHERE vote_method NOT IN ('show_of_hands', 'roll_call', 'without_vote')
    UNION ALL
    SELECT 'dim_decision', 'outcome', outcome FROM dim_decision
    WHERE outcome NOT IN ('accepted', 'rejected')
    UNION ALL
    SELECT 'bridge_case_submitter', 'relation', relation FROM bridge_case_submitter
    WHERE relation NOT IN ('submitter', 'co_submitter')
    UNION ALL
    SELECT 'fct_party_vote', 'vote', vote FROM fct_party_vote
    WHERE vote NOT IN ('for', 'against', 'not_voted')
    UNION ALL
    SELECT 'fct_member_vote', 'vote', vote FROM fct_member_vote
    WHERE vote NOT IN ('for', 'against', 'not_voted')
) cells(model, column_name, value)
GROUP BY ALL
