"""Operators that turn a raw corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a string ``text``. Unless an operator documents
otherwise, null text is treated as empty, IDs may be null or duplicated, every row is processed, and
other columns pass through unchanged regardless of their names. Nothing else in the library depends
on this package.
"""
