"""Structured Streaming loads of the raw flight dump."""
