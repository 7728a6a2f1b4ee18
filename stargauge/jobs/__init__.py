"""Batch jobs that read and write files. Each is safe to interrupt at any point and rerun."""
