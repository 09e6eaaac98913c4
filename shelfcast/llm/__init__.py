"""Operators that prepare text for training language models: filter, deduplicate, score, encode.

Nothing else in the library depends on this package. Per-document operations are column functions,
so they never affect other columns, regardless of their names. Cross-document operations take and
return DataFrames, and read only the columns listed in their docstrings.
"""
