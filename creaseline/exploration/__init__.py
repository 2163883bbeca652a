"""Exploratory analysis of raw data: profiles, frequencies, distributions and candidate cleaning rules."""
