"""Historical wait time and queue analysis."""
