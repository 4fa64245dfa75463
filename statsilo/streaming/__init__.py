"""Structured Streaming jobs over arriving responses and batch rows."""
