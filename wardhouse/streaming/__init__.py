"""Structured Streaming versions of the load, data quality checks and monitors."""
