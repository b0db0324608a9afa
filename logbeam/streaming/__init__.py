"""Structured Streaming versions of the metrics, dead letters and alerts."""
