"""Structured Streaming versions of preparation, staging and the daily snapshot."""
