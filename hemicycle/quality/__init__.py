"""Data quality checks that run with every build."""
