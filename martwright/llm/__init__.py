"""Prepare text for language-model training: filter, deduplicate, score, format and pack.

A document table has an integer ``doc_id`` column and a ``text`` column. Throughout this package:

- Each row is a document, even if its id is null or duplicated. Null text is treated as empty.
- Documents are ordered by id, nulls last, and then by the CRC-32 of their text.
- Empty input produces an empty result.
- Other columns never affect processing, regardless of their names. Functions that add columns
  overwrite those of the same name; functions that filter or rewrite documents preserve the input
  columns.
"""
