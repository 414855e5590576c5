"""Operators that turn a raw text corpus into training data for language models.

The rest of the library does not import this package. See the package's ``README.md`` for details on each operator.
"""
