"""Batch and streaming windowed sentiment analytics for short posts, built on PySpark."""

__version__ = "0.1.0"
