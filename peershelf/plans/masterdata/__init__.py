"""Master data for items, stores, promotions and prices, and input data quality checks."""
