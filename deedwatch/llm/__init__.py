"""Operators that prepare a text corpus for language model training. See README.md in this package for details.

Every operator takes a DataFrame of documents with `doc_id` and `text` columns. Unless its docstring says
otherwise, it returns the same rows with its output columns added, and handles edge cases as follows:

- Null text is treated as an empty string. Nulls in other columns, including `doc_id`, are passed through.
- Duplicate rows are treated as separate documents that are exact duplicates of each other.
- Each text is processed whole and must fit in a single task's memory.
- An input column with the same name as an output column is overwritten; all others are preserved, regardless of name.
- Empty input yields an empty result with the usual schema.
"""
