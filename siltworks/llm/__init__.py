"""Operators that turn raw text into training data for language models.

Nothing else in the library imports this package. Each operator takes DataFrames and reads only the
columns it specifies, so extra columns have no effect. `queries` applies the operators to a corpus directory.
"""
