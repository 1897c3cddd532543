"""Spark batch and streaming jobs that count, audit and mirror database change feeds."""

__version__ = "0.2.0"
