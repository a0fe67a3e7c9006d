"""Models for per-window sentiment class counts and word valence."""
