"""Structured Streaming jobs that incrementally update tables as bars and payloads arrive."""
