"""Counts of the archived feed by window, calendar period and table."""
