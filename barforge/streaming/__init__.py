"""Structured Streaming jobs: day files and API responses as they arrive."""
