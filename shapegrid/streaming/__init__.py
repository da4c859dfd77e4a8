"""Structured Streaming jobs that incrementally update indexes, search results and alerts."""
