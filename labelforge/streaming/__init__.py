"""Incremental (Structured Streaming) versions of the dataset and scoring jobs."""
