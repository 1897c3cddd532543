"""Delivery latency, duplicate deliveries and their effect on counts."""
