-- uses: term_participation agreement_matrix motions_by_party
SELECT term_id, term_id || ' term' AS label, list(party ORDER BY party_rank) AS parties,
    coalesce((
        SELECT list({a: a, b: b, share: m.share, 'both': both_voted, same: same_vote} ORDER BY a, b)
        FROM agreement_matrix m WHERE m.term_id = p.term_id
    ), []) AS cells,
    list(struct_pack(party, seats, decisions, took_part, share) ORDER BY party_rank)
        AS participation,
    coalesce((
        SELECT list({party: m.party, accepted: accepted, rejected: rejected} ORDER BY m.party_rank)
        FROM motions_by_party m WHERE m.term_id = p.term_id
    ), []) AS motions_by_party
FROM term_participation p GROUP BY term_id
