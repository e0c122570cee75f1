"""Preparation of text corpora for model training: filters, de-duplication, sharding, token files and packing.

Each operator takes a table of documents with a ``doc_id`` (long) and a ``text`` (string) column;
other columns are ignored or passed through.  ``jobs`` applies the operators to a folder of tables.
"""
