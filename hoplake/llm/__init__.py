"""Operators that prepare a text corpus for training a language model.

A corpus is a DataFrame with an integer `doc_id` column and a `text` column. Unless documented
otherwise, an operator preserves all input rows and columns and adds its own output columns:

- An input column with the same name as an output column is overwritten. All others pass through.
- Null text is treated as an empty string, and text is never truncated.
- `doc_id` may be null or duplicated. When documents are ordered by it, nulls sort last.
- An empty corpus produces an empty result with the usual schema.
"""
