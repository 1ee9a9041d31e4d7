"""Structured Streaming versions of the jobs, which update their output tables incrementally."""
