"""Streaming jobs run on the recorded topic."""
