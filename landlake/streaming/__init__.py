"""Structured Streaming jobs: topic to lake with per-batch statistics."""
