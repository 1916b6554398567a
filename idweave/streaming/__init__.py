"""Structured Streaming jobs over the live link feed."""
