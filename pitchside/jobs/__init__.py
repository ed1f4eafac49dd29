"""Batch jobs that load or update stored tables. Each commits atomically and is safe to rerun."""
