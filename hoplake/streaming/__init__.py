"""Structured Streaming jobs that incrementally update the lake layers and dashboard tables."""
