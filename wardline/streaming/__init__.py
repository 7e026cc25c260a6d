"""Structured Streaming jobs that keep the clean tables current as the feed arrives."""
