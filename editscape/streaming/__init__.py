"""Structured Streaming forms of the revision jobs."""
