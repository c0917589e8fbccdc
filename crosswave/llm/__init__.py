"""Prepare text and embeddings for training language models. Nothing else in the library depends on this package.

Unless documented otherwise, operators preserve all input rows and columns, treat null text as an empty string,
process text of any length without truncation, and overwrite input columns that share a name with a result column.
"""
