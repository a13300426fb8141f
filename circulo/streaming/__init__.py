"""Structured Streaming forms of the return-processing jobs."""
