"""Queries that inspect API responses."""
