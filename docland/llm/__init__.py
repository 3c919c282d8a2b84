"""Operators that prepare text and vectors for training language models.

Each module holds one operator: a function over DataFrames with an interface
of its own, and a ready-made job over the ``documents`` or ``embeddings``
table of a folder.  Nothing else in the library imports this subpackage.
"""
