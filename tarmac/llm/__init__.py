"""Operators that prepare text for language-model training: deduplication, filtering, packing and formatting."""
