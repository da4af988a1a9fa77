"""Operators that clean, score, deduplicate and tokenize text for training data."""
