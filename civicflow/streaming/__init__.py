"""Structured Streaming jobs over a partitioned message log."""
