"""Structured Streaming versions of the jobs, over landed lines as they arrive."""
