-- uses: term_participation motions_by_party
SELECT party, party_rank, term_id || ' term' AS term_label, seats,
    format('{:,}', decisions) AS decisions_label,
    round_even(round(share * 10000) / 100, 0)::INT || '%' AS took_part_label,
    format('{:,}', accepted) AS accepted_label, format('{:,}', rejected) AS rejected_label,
    coalesce(round_even(accepted * 100 / (accepted + rejected), 0)::INT || '%', '–')
        AS accepted_share_label
FROM term_participation LEFT JOIN motions_by_party USING (term_id, party, party_rank)
WHERE term_id = (SELECT max(term_id) FROM term_participation)
