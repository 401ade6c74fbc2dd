"""Batch jobs that write to a dataset."""
