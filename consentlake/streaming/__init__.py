"""Incremental loads with Structured Streaming: only unseen files are processed."""
