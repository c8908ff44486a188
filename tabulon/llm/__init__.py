"""Operators for preparing language-model training data.

Each module holds one operator on DataFrames plus the job that applies it to a
folder of tables.  Nothing else in the package imports this subpackage.
"""
