"""Sales and shipping reports over the order table."""
