"""Batch jobs that persist their results. Each is safe to interrupt and rerun."""
