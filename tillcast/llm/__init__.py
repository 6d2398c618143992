"""Text preprocessing for LLM training: extraction, filtering, deduplication, tokenization and file I/O.

Operators take and return DataFrames. A document table has an integer ``doc_id`` and a ``text`` column.
Unless documented otherwise, null text is treated as an empty string, duplicate rows each produce their
own result, empty input returns no rows, other columns pass through, and an output column overwrites an
input column of the same name.
"""
