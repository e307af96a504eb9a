"""Training corpus preparation: deduplication, filtering, scoring, mixing and tokenization.

Operators take a DataFrame with ``doc_id`` and ``text``; some also read ``lang`` and ``source``.
Unless documented otherwise, they all handle edge cases the same way:

- Null text is treated as empty. A null ``lang`` or ``source`` is treated as a distinct value.
- Null and duplicate ``doc_id`` values are allowed. Every input row counts and gets its own result.
- Texts are never truncated. Empty input produces empty output.
- Other columns never affect the result. Operators that return whole rows pass them through,
  overwriting any that share a name with an output column.
"""
