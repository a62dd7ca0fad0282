"""Column expressions for time, grid zones, text formats and message types. All run in the JVM."""
