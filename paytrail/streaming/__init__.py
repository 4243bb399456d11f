"""Structured Streaming versions of the cleaning, metrics and anomaly counts."""
