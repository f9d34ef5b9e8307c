"""Incremental jobs: Structured Streaming queries and batch merges."""
