"""Structured Streaming jobs that update metrics incrementally as logs arrive."""
