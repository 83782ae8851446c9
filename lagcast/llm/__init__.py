"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``,
``text`` and any further columns) and the job that applies it to a folder of
tables.  Nothing else in the library imports this package.
"""
