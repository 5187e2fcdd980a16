"""Tallyhouse uses Spark to load CSV exports of sales orders into a warehouse and maintain its rollups."""

__version__ = "0.1.0"
