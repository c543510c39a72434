"""Text corpus preprocessing for language model training.

The operators take a DataFrame with an integer `doc_id` and a string `text`. Both columns may
contain duplicates or nulls; each operator documents how it handles them.
"""
