"""Readers and writers for API pages, change logs, JSON Lines and warehouse tables."""
