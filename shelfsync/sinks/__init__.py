"""Data sinks: datasets with atomic commits, and file exports."""
