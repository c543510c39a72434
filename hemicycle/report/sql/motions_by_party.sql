-- uses: mart_outcomes_by_submitter term_participation
SELECT p.term_id, party, party_rank, accepted, rejected,
    floor(accepted * 10000 / (accepted + rejected) + 0.5) / 10000 AS accepted_share
FROM term_participation p
JOIN mart_outcomes_by_submitter m ON m.term_id = p.term_id AND m.submitter_party = p.party
WHERE case_type = 'motion'
