"""Transformations from source feeds to warehouse rows. Nothing in this package modifies a table."""
