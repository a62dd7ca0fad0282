"""Queries that generate, load, publish and archive message logs."""
