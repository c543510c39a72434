-- uses: fct_member_vote
WITH days AS (SELECT DISTINCT decided_on AS day FROM fct_member_vote),
seats AS (
    SELECT * FROM days JOIN fractie_zetel_changes
        ON (timezone('Europe/Amsterdam', source_updated)::DATE > day) IS NOT TRUE
    QUALIFY 1 = row_number() OVER (
        PARTITION BY day, id
        ORDER BY source_updated DESC NULLS LAST, resume_token DESC NULLS LAST, loaded_at DESC
    )
),
assignments AS (
    SELECT * FROM days JOIN fractie_zetel_persoon_changes
        ON (timezone('Europe/Amsterdam', source_updated)::DATE > day) IS NOT TRUE
    QUALIFY 1 = row_number() OVER (
        PARTITION BY day, id
        ORDER BY source_updated DESC NULLS LAST, resume_token DESC NULLS LAST, loaded_at DESC
    )
),
known AS (
    SELECT a.day AS decided_on, a.persoon_id AS member_id, min(s.fractie_id) AS known_party_id
    FROM assignments a JOIN seats s ON s.day = a.day AND s.id = a.fractie_zetel_id
    WHERE NOT a.deleted AND NOT s.deleted AND timezone('Europe/Amsterdam', van)::DATE <= a.day
        AND (timezone('Europe/Amsterdam', tot_en_met)::DATE < a.day) IS NOT TRUE
    GROUP BY ALL
)
SELECT vote_id, member_id, decided_on, seat_party_id, known_party_id,
    seat_party_id IS DISTINCT FROM known_party_id AS revised
FROM fct_member_vote LEFT JOIN known USING (decided_on, member_id)
