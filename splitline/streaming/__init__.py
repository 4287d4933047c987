"""Structured Streaming versions of the jobs, which process pages and rows as they arrive."""
