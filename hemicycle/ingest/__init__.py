"""Ingest fetched API pages into change logs and track the loads in a journal."""
