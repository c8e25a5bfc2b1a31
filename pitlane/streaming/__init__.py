"""Structured Streaming jobs that keep the lake current as feeds arrive."""
