"""Key columns shared by all stages.

The most selective column comes first, because Spark's sort compares a prefix of the first key before it
compares whole rows.
"""

# Stores are only compared with stores of the same type, within one product line and half-month.
TYPE_LINE_KEY = ["store_type", "line_id"]
GROUP_KEY = [*TYPE_LINE_KEY, "period_start"]

# After sales are aggregated by item, a store has at most one row per catalog item, regardless of sales volume.
STORE_LINE_KEY = ["store_id", *TYPE_LINE_KEY]
STORE_KEY = ["store_id", *GROUP_KEY]
STORE_ITEM_KEY = [*STORE_KEY, "item_id"]

# Tables are partitioned so that a run on a subset of periods, lines or store types overwrites whole partitions.
PARTITION_COLUMNS = ["period_start", "line_id", "store_type"]
