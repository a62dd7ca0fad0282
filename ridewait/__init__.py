"""Wait-time analytics for ride-hailing on Apache Spark.

Each ride emits a request, ETA updates and a pickup. This package aggregates those messages into a
typical-day profile and a live view of the waiting riders in each zone of a city.
"""

__version__ = "0.1.0"
