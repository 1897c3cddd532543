"""Maintenance, audits and analysis of the stored count table."""
