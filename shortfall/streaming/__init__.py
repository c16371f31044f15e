"""Incremental and streaming maintenance of sales, claims and name tables."""
