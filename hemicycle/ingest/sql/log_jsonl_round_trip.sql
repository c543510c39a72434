SELECT * FROM besluit_changes
