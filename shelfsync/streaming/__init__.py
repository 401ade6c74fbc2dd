"""Restartable Structured Streaming jobs that incrementally update a dataset's tables."""
