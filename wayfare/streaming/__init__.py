"""Incremental and streaming maintenance of points and segment tables."""
