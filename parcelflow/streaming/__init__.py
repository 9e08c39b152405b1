"""Structured Streaming jobs over arriving transaction records."""
