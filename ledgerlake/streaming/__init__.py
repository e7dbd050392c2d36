"""Structured Streaming versions of landing, cleaning and the running marts."""
