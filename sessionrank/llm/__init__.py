"""Text corpus preparation for language model training: scan, filter, deduplicate, mix, tokenise and shard.

Operators take a DataFrame with ``doc_id`` and ``text``. Null text is treated as empty, and texts are never
truncated. Operators read only the columns they reference, regardless of how any other columns are named.
"""
