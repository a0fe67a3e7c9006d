"""Text corpus preparation for language model training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` and ignore all other columns, regardless of name.
Null text is treated as empty. Nothing else in the library depends on this package.
"""
