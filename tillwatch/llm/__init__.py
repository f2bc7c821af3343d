"""Operators that turn raw text into training data for language models.

Annotation operators preserve all rows and columns, but overwrite any existing column with the same
name as an output column. Offsets are zero-based code point indices with exclusive ends.
"""
