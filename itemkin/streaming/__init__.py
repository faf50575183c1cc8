"""Structured Streaming jobs over the review feed, dump files and query lists."""
