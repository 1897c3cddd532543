"""Timing, size and completeness of initial snapshot loads."""
