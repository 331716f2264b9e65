"""Batch jobs that write tables. Concurrent writes to the same table are not supported."""
