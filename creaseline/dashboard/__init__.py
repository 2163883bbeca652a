"""Dashboard metrics, precomputed for every filter selection."""
