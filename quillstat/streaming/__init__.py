"""Structured Streaming jobs over feeds of ordered items."""
