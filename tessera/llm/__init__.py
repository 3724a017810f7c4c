"""Operators that prepare, filter and encode text for language-model training."""
