"""Operators that prepare a text corpus for training a language model.

All operators take a DataFrame with ``doc_id`` and ``text`` columns and follow these rules:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Text is processed in full, without truncation.
- Each input row produces one output row, so empty input produces an empty result. IDs may be null
  or duplicated; each row is treated as a separate document.
- Other columns never affect the result. An operator that *adds* columns preserves the existing
  ones, overwriting any with the same name as an added column.
"""
