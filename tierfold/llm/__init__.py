"""Corpus preparation for language model training: filtering, scoring, deduplication, mixing and token files.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column.
Nothing else in the library depends on this package.
"""
