"""Text corpus preparation for language-model training: cleaning, tokenization and packing.

Text operators take a DataFrame with ``doc_id`` and ``text`` columns. Null text is treated as empty,
a null id is treated as a regular id, and extra columns never cause conflicts, regardless of their
names. Vector operators follow the same conventions with ``vec_id`` and ``embedding``.
"""
