"""Operators for preparing training text: filter, de-duplicate, mix, encode.

Every operator takes and returns DataFrames keyed by ``doc_id`` (or
``page_id``).  ``queries`` applies each one to its whole table.
"""
