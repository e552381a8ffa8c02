"""Structured Streaming jobs. Each run processes the files that arrived since the previous run and then stops."""
