"""Text corpus preparation for language model training: filtering, deduplication, mixing, tokenisation and search.

Operators are DataFrame-to-DataFrame transformations. Those that add columns overwrite input columns with the same
names and preserve all others. Nothing else in the library depends on this package.
"""
