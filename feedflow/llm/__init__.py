"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general DataFrame interface and the
query that runs it over a folder of tables.
"""
