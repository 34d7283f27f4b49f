"""Preparation of training text: filters, deduplication, token counts and packing.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and what
else it names) and is independent of the other subpackages' tables.  The rest
of the library does not import this subpackage.
"""
