"""Reconstruct source rows and transactions from change events."""
