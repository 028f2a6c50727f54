"""Distributed algorithms shared across jobs: ranking within large groups, and nearest-neighbour search."""
