"""Data sources and sinks: the feed, the history, the topic and result tables."""
