"""Generic DataFrame operators with no parliament-specific logic.

All of them tolerate data skew, where a single key has a large share of the rows.
"""
