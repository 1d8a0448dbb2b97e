"""Structured Streaming jobs that keep log-derived tables current as exports arrive."""
