"""Operators that turn raw web archives and documents into training data.

Nothing else in the library imports this package.  Operators take and return
DataFrames; the ``queries`` module applies them with production parameters to
a folder of tables.
"""
