"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- null text is treated as empty, and text is never truncated, regardless of length;
- rows with null or duplicate IDs are processed normally, and identical rows produce identical results;
- empty input produces an empty result with the usual schema;
- extra columns, regardless of name, are ignored by reports and passed through unchanged by filters.
"""
