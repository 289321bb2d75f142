"""Structured Streaming jobs over stat files as they land."""
