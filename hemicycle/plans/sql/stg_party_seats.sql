-- uses: live_seats
SELECT id AS seat_id, fractie_id AS party_id, gewicht AS weight, source_updated FROM live_seats
