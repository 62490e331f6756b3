"""Structured Streaming: running aggregates, replay-safe publication, landing and replay."""
