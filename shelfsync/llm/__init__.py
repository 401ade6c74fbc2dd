"""Text corpus preparation for language model training: filtering, deduplication, tokenization and packing.

Operators take DataFrames with `doc_id` and `text` columns. Reporting operators ignore all other columns, while
filtering operators pass them through regardless of name. `queries` applies the operators to a directory of tables.
"""
