"""Data sources and sinks: tables, text files, topics, archives and stores."""
