"""Decode raw messages into change records and typed tables, and report on their payloads."""
