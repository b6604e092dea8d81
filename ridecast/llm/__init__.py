"""Operators that turn a crawled text corpus into training data for a language model.

All operators follow the same input conventions:

- Rows are deduplicated by id. If duplicates differ, a content hash breaks the tie, so every operator selects
  the same text. Rows with a null id can't be reported and are ignored.
- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Operators read only the columns they reference, so extra columns can't cause name collisions.
- Empty input produces an empty result with the usual schema.

Intermediate tables are written to ``spark.checkpoint.dir``, and every task is a pure function of its input, so
jobs tolerate executor loss.
"""
