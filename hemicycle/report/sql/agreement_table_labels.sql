-- uses: term_agreement term_participation mart_overview
SELECT party_a, party_b, term_id || ' term' AS term_label, format('{:,}', both_voted) AS both_label,
    coalesce(round_even(round(share * 10000) / 100, 0)::INT || '%', '–') AS share_label,
    (SELECT strftime(latest_source_change_on, '%-d %b %Y') FROM mart_overview) AS as_of_label
FROM term_agreement WHERE term_id = (SELECT max(term_id) FROM term_participation)
