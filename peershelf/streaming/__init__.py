"""Structured Streaming jobs that update results incrementally.

POS data can arrive weeks late and must not be dropped, so no watermark can evict entries from Spark's state store.
State therefore only tracks which store has sold which item, which does not grow with the receipt count. Everything
else is persisted to tables. Large tables are either partitioned by business day, so that a micro-batch overwrites
only the affected partitions, or appended to and compacted periodically.
"""
