"""Structured Streaming jobs over export rows as they land."""
