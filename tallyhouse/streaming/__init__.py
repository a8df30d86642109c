"""Structured Streaming jobs that keep staging and the review fact current."""
