"""Prepare a text corpus for language-model training: filter, scan, deduplicate, mix, tokenize.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``, or just
the text as a column. Nothing else in the library depends on this package.
"""
