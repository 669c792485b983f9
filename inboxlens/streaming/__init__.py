"""Structured Streaming jobs that keep stored summaries current."""
