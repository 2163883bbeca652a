"""Structured Streaming jobs over the live scoring feed."""
