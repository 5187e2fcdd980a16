"""Data quality checks for landing files, staged batches and warehouse tables."""
