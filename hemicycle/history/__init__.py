"""Historical analysis of the change logs: versions, revisions, replays and delivery lag."""
