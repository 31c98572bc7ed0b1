"""Structured Streaming jobs that incrementally update event logs and their reports."""
