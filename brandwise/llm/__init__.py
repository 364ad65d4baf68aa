"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

Operators take document DataFrames with an integer ``doc_id`` column and a ``text`` column. Operators that return
documents pass all other columns through, except that an output column replaces an input column of the same name.
Nothing else in the library depends on this package.
"""
