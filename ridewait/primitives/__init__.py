"""Exact windows, joins and aggregates that stay parallel under heavy key skew."""
