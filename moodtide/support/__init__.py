"""Utilities used by all layers: shared storage, file readers, and DataFrame caching and materialization."""
