"""Batch jobs that write their results to a table store. Each is safe to interrupt and rerun."""
