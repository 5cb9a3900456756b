"""Readers for delimited, whitespace, multi-line and counted text records, and text sinks."""
