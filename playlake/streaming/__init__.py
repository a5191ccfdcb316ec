"""Structured Streaming jobs that update tables incrementally as responses arrive."""
