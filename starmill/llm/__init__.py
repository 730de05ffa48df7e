"""Operators that prepare a text corpus for training a language model.

Nothing else in Starmill imports this package. `jobs` applies the operators to the tables in a data directory.
"""
