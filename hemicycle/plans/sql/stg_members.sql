-- uses: live_persons
SELECT id AS member_id, nummer AS member_number, initialen AS initials, roepnaam AS first_name,
    tussenvoegsel AS surname_prefix, achternaam AS surname, functie AS "current_role",
    fractielabel AS party_label, source_updated
FROM live_persons
