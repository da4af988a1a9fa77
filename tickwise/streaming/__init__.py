"""Structured Streaming jobs over the live trade topic."""
