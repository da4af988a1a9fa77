"""Readers and writers for landed tables, topics and bar stores."""
