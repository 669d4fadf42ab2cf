"""Operators that turn crawled pages and raw documents into training data for language models.

All operators take and return DataFrames. Unused columns are passed through, and an output column replaces
an input column of the same name.
"""
