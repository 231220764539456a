"""Operators that turn crawled documents into training data for language models.

Most take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. The following
conventions apply to all operators, in addition to those each one documents:

- Null text is treated as an empty string, and text is never truncated.
- Every row is a document, even if its id is duplicated. Null ids sort last.
- Other columns pass through regardless of name, unless the caller uses that name for an output column.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
