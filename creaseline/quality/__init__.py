"""Data quality checks that count issues without modifying the data."""
