"""Operators that turn a raw text corpus into training data.

Each module holds one operator as a function of DataFrames, and beside it the
ready-made report over the corpus tables. Nothing outside this package imports
it.
"""
