"""Filters, deduplication, quality checks, merge, statistics, sampling,
the isolation forest and TreeSHAP."""
