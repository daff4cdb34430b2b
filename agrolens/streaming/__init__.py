"""Structured Streaming jobs over the fetch logs and the request log."""
