"""Structured Streaming jobs that consume the ride message topic."""
