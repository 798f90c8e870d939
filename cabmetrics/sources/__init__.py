"""Scans, the CSV hand-off, extract-file parsing and table writers."""
