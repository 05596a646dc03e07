"""Readers for landing zone feeds and warehouse snapshots."""
