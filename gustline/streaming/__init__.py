"""Structured Streaming jobs over the live sample feed and the upload folder."""
