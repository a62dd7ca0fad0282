"""Intermediate tables produced by the jobs."""
