"""Models fitted to the order table with Spark aggregations and applied with joins."""
