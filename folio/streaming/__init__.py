"""Structured Streaming loads with replay-safe upserts."""
