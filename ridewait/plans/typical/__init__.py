"""Queries for the typical-day profile and its variants."""
