"""Analyses that supplement the report: tallies, members, cases, blocs and statistical models."""
