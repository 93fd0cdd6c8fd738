"""Text corpus preparation for language model training: extraction, filtering, deduplication, packing and sharding.

Operators take and return DataFrames. A corpus is any DataFrame with an integer `doc_id` and a string `text`.
Reports contain only their documented columns, and filters preserve the input columns exactly, so extra
columns of any name are safe. `queries` applies operators to a directory of tables.
"""
