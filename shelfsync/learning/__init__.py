"""Machine learning models trained on the catalog and the run history."""
