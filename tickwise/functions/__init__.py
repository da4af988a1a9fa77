"""Column-level helpers: frame parsing, numeric text, time buckets, statistics."""
