"""Structured Streaming jobs over landed line files (see snaplake.streaming.lines)."""
