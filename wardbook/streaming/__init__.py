"""Resumable Structured Streaming jobs over feeds of clinic records."""
