"""Structured Streaming jobs over the change feed and the ticket stream."""
