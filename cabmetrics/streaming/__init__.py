"""Structured Streaming versions of the raw-table load and the summary."""
