"""Incremental versions of the landing, feed and duel jobs on Structured Streaming."""
