"""Structured Streaming jobs over the request topic and the prediction log."""
