"""Tests for the corpus jobs."""
