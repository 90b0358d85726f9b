"""Stateless DataFrame transformations that never depend on the current time."""
