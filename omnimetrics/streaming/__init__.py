"""Structured Streaming versions of the metrics."""
