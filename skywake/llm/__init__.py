"""Preparation of text corpora for training language models.

Operators take a DataFrame of documents with a bigint ``doc_id`` and a string ``text``. Each
documents how it handles nulls, empty texts and duplicate rows. All process texts of any length
without truncation and return an empty result for empty input. Added columns replace existing
columns of the same name; all others pass through. See ``README.md`` in this package for the methods.

Nothing else in the library imports this package, so it can be removed as a whole.
"""
