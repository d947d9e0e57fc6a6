"""Structured Streaming jobs that run while both systems are live or the import is in progress."""
