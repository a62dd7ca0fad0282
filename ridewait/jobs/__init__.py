"""Batch jobs. Each reads its input, quarantines invalid records and writes its result."""
