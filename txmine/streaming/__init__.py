"""Structured Streaming jobs over the basket and rating tables."""
