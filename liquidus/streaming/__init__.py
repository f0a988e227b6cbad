"""Structured Streaming jobs over landing trade workbooks."""
