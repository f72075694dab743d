"""Structured Streaming jobs over registry lines arriving as files."""
