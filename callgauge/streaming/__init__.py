"""Structured Streaming jobs whose results do not depend on batch sizes or arrival order."""
