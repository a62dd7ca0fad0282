"""Message volume and data quality queries."""
