"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames; ``queries`` applies the
operators to the tables of a folder with production parameters.
"""
