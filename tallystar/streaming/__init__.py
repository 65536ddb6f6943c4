"""Structured Streaming jobs that incrementally update sales facts, rankings and quality checks."""
