"""Retry-safe writers for Parquet directories and SQL tables."""
