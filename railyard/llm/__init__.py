"""Operators that clean, filter, deduplicate and encode text for training corpora."""
