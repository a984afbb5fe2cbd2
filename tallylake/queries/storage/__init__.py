"""Queries that write, merge and archive tables."""
