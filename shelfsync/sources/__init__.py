"""Data sources: input tables, archived page files and the marketplace APIs."""
