"""Structured Streaming jobs that update tables incrementally, using the same logic as the batch jobs."""
