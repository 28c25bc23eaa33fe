"""Text preprocessing for language model training: extraction, filtering, deduplication, scoring and tokenization.

Operators read the ``doc_id`` and ``text`` columns and ignore all others, regardless of name. Null text is
treated as empty, and ids may be null or duplicated. Nothing else in the library depends on this package.
"""
