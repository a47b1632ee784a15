"""Structured Streaming jobs that keep the layers current as responses arrive."""
