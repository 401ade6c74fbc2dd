"""Product catalog merges, data quality checks and reports."""
