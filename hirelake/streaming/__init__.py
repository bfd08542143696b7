"""Structured Streaming over landed hire files."""
