"""Structured Streaming jobs over the revenue feed."""
