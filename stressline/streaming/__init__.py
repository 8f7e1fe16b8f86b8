"""Structured Streaming jobs that keep curated tables current as landed rows arrive."""
