-- uses: bridge_party_membership fct_member_vote
WITH seats AS (
    SELECT member_id, party_id, valid_from, coalesce(valid_until, DATE '9999-01-01') AS valid_until
    FROM bridge_party_membership
    WHERE member_id IS NOT NULL AND party_id IS NOT NULL
        AND valid_from <= coalesce(valid_until, valid_from)
),
starts AS (
    SELECT DISTINCT member_id, party_id, valid_from AS spell_from FROM seats s
    WHERE NOT EXISTS (
        FROM seats o WHERE o.member_id = s.member_id AND o.party_id = s.party_id
            AND s.valid_from - 1 BETWEEN o.valid_from AND o.valid_until
    )
),
spells AS (
    SELECT s.member_id, s.party_id, spell_from, max(valid_until) AS last_day,
        count(*) AS assignments
    FROM seats s ASOF JOIN starts t
        ON t.member_id = s.member_id AND t.party_id = s.party_id AND s.valid_from >= t.spell_from
    GROUP BY ALL
)
SELECT member_id, party_id, spell_from, nullif(last_day, DATE '9999-01-01') AS spell_until,
    assignments, (
        SELECT count(*) FROM fct_member_vote v
        WHERE v.member_id = s.member_id AND decided_on BETWEEN spell_from AND last_day
    ) AS votes
FROM spells s
