"""Text preprocessing for language model training: filtering, deduplication, tokenisation and sequence packing.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Unless its docstring says otherwise:

- Null text is treated as empty, and long text is never truncated.
- Null ids are passed through.
- Each input row produces one output row, including duplicates.
- Other columns are ignored, regardless of their names.
- Empty input produces empty output.
"""
