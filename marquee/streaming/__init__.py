"""Structured Streaming jobs for documents and comments that keep arriving."""
