"""Reusable relational operators over DataFrames.

Each operator takes column names as parameters and returns a lazy DataFrame.
"""
