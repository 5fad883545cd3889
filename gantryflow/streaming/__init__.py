"""Structured Streaming jobs over the live camera feed."""
