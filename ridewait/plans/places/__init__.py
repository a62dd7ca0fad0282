"""Geospatial and fleet queries."""
