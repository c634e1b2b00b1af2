"""Structured Streaming jobs that process a running study's results as they arrive."""
