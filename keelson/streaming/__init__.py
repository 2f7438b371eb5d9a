"""Structured Streaming jobs over the step log."""
