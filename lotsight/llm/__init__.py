"""Operators that turn crawled text into training data: extraction, filters, near-duplicate
removal, mixing, token ids and packing.

Operators take DataFrames and column values; ``queries`` applies each one to the tables of a
folder. Nothing else in the library depends on this package.
"""
