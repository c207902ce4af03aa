"""Text preprocessing for language-model training: filtering, deduplication, packing and sharding.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- Null text is treated as empty, texts are never truncated, and empty input produces empty output.
- ``doc_id`` is the document key. Rows with a null ID are dropped, and duplicate IDs are resolved
  by keeping the row with the greatest ``text`` value, so duplicate rows count once.
- Extra columns do not affect the result. When an operator returns them, they pass through
  unchanged, unless an output column of the same name overwrites them.

No other part of ``tallywalk`` imports this package.
"""
