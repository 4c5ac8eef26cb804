"""Restartable Structured Streaming jobs that incrementally update a persisted table."""
