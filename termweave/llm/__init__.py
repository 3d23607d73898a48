"""Operators that prepare a corpus for language model training. Nothing else in the library depends on them.

Input DataFrames have ``doc_id`` and ``text`` columns. Null text is treated as empty, and text is never
truncated. Operators that add columns overwrite any column of the same name and preserve the rest.
"""
