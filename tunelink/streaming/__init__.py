"""Structured Streaming jobs that incrementally update stored tables from records and changes."""
