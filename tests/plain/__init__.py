"""Slow, single-machine statements of what the jobs compute."""
