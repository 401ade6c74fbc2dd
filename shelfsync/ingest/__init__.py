"""Transform raw API responses into flat product records."""
