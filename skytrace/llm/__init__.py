"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this subpackage. Each module holds one
operator over DataFrames; ``jobs`` applies them to tables stored as Parquet.
"""
