"""Operators that prepare text corpora for training language models.

Each module holds one operator, a function from DataFrames to a DataFrame, and
beside it the query or pipeline stage that applies it to a stored table.  The
rest of ``fleetlens`` does not import this subpackage.
"""
