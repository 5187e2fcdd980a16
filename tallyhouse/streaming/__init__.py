"""Structured Streaming jobs that process uploads and their notifications as they arrive."""
