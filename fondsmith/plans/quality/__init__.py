"""Data quality checks for missing, invalid, duplicate or outdated catalogue data."""
