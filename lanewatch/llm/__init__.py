"""Operators that prepare a text corpus for training language models. See this package's README.md.

This package is optional: the rest of the library does not import it.
"""
