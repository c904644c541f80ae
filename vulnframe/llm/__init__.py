"""Operators that prepare text and vectors for training large models.

Each module holds one operator with its own interface; ``queries`` applies them to
the tables of a data folder. The rest of the library does not depend on this package.
"""
