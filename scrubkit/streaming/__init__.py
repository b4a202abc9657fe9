"""Structured Streaming and incremental jobs that survive restarts."""
