"""Operators that prepare text, web pages and embeddings as training data.

Every module holds one operator over DataFrames; ``jobs`` applies each of them to the
tables ``documents``, ``pages`` and ``embeddings`` of a folder.
"""
