"""Table operators: plain functions that take and return DataFrames.

A DataFrame has no implicit row index, so operators that need a row identifier take `key` and those that need a
row order take `order`. Both null and NaN are treated as missing.
"""
