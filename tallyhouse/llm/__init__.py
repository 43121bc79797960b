"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. `queries` applies each operator to its default table.
"""
