"""Corpus preparation for language model training: filtering, deduplication, redaction, tokenization and sharding.

Every operator takes ``docs``, a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless stated otherwise:

- Null text is treated as empty, and texts are never truncated.
- Rows are processed independently, so null or duplicate ``doc_id`` values and duplicate rows are preserved.
- Empty input produces an empty result with the usual schema.
- Reports contain only their documented columns. Filters and text transformations return exactly the columns of
  ``docs``. Extra input columns do not affect either, regardless of their names.
"""
