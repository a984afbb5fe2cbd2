"""Queries that run streaming jobs against replayed source data."""
