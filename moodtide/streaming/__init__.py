"""Structured Streaming jobs. Each returns its running query for the caller to await or stop."""
