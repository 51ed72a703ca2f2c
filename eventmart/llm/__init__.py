"""Operators that turn raw text tables into training data for language models.

Each module holds one operator that takes and returns DataFrames;
``queries`` applies them to the stored tables.
"""
