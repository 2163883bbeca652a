"""Lazy query plans for each layer of the data model: raw tables, clean tables, summaries and career views."""
