"""Structured Streaming jobs that incrementally update tables as articles, terms and pages arrive."""
