-- uses: calendar_days live_sittings
SELECT date_day, year(date_day) AS year, month(date_day) AS month, isoyear(date_day) AS iso_year,
    week(date_day) AS iso_week, isodow(date_day) AS iso_day_of_week,
    dayname(date_day) IN ('Saturday', 'Sunday') AS is_weekend, term_id, count(id) AS sittings
FROM calendar_days LEFT JOIN live_sittings ON timezone('Europe/Amsterdam', datum)::DATE = date_day
GROUP BY date_day, term_id
