"""Structured Streaming jobs over arriving settlement change rows."""
