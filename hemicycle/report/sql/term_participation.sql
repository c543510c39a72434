-- uses: mart_party_participation
SELECT term_id, party,
    row_number() OVER (PARTITION BY term_id ORDER BY seats DESC, party) AS party_rank,
    * EXCLUDE (term_id, party), floor(took_part * 10000 / decisions + 0.5) / 10000 AS share
FROM (
    SELECT term_id, party, coalesce(last(seats ORDER BY month_start), 0) AS seats,
        max(month_start) AS last_month, sum(decisions)::BIGINT AS decisions,
        sum(took_part)::BIGINT AS took_part, sum(not_voted)::BIGINT AS not_voted,
        sum(declared_mistakes)::BIGINT AS declared_mistakes
    FROM mart_party_participation WHERE party IS NOT NULL GROUP BY term_id, party
)
