"""Readers for external sources: clickstream CSV files and API responses from the context services."""
