"""Structured Streaming jobs that update tables incrementally and recover after restarts."""
