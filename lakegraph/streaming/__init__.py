"""Structured Streaming jobs: account state from a change feed, research page versions."""
