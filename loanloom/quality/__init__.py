"""Data quality checks for the raw feeds, the cleaning rules and the gold layer."""
