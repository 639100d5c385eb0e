"""Operators that prepare text for language-model training.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
``documents``, ``pages``, ``labels`` and ``benchmark`` tables of a folder.
Nothing outside this package imports it.
"""
