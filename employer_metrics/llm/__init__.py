"""Operators that turn crawled documents into language-model training data.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
tables of a folder with standard parameters.
"""
