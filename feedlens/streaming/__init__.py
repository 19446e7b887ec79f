"""Structured Streaming jobs over landed feed and notice files."""
