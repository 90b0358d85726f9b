"""Wardhouse: build warehouse tables on Spark and monitor their health."""

__version__ = "0.1.0"
