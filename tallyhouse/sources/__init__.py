"""Readers and writers: CSV folders, notifications, Parquet tables and SQL databases."""
