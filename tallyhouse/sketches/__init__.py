"""Compact sketches and samples for approximate queries over a load."""
