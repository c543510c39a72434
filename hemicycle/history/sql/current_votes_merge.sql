-- uses: live_votes
SELECT * EXCLUDE (deleted, api_updated, origin, batch_id) FROM live_votes
