"""Structured Streaming jobs that incrementally update tables from a live contact feed."""
