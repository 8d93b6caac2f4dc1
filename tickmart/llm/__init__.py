"""Operators that turn a corpus into training data for language models.

Nothing else in the library depends on this package. Operators that add columns preserve all input
rows and columns, except that an added column replaces any input column of the same name.
"""
