"""Operators that turn raw pages and documents into training data for language models.

``jobs`` contains the entry points that read a data directory. Nothing else in the library depends on
this package, which requires Python, numpy and pyarrow on the executors.
"""
