"""Operators that prepare documents for training language models.

Each module holds one operator over a table of documents; ``queries`` applies
them to ``documents.parquet``.  Nothing else in the library imports this
subpackage.
"""
