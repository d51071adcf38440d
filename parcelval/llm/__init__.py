"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text``; vectors are rows with ``vec_id`` and ``embedding``.
``queries`` applies each operator to the tables in a data directory. Nothing else in the library
depends on this package.
"""
