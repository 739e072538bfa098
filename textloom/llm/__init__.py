"""Operators that prepare text collections for training language models.

Each module holds one operator and the query that applies it to a folder of
tables.  They take DataFrames, leave columns they do not know alone and
combine in any order.
"""
