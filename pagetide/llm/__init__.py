"""Preparing text corpora for language models.

Operators take DataFrames with at least ``doc_id`` and ``text`` (or ``page_id``
and ``url``) and ignore any further columns.  ``jobs`` runs them over a table
folder.
"""
