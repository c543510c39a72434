-- uses: live_persons member_mentions
SELECT member_id, nummer AS member_number,
    CASE WHEN written = '' THEN name_elsewhere ELSE written END AS display_name,
    achternaam AS surname, fractielabel AS party_label_now, functie AS "current_role",
    achternaam IS NOT NULL AS has_source_profile
FROM (
    SELECT *, trim(
        concat(coalesce(roepnaam, initialen), ' ', tussenvoegsel || ' ', achternaam), ' '
    ) AS written
    FROM live_persons
) JOIN member_mentions ON member_id = id
