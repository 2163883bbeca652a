"""Batch jobs that read inputs, apply transformations and data quality checks, and publish tables."""
