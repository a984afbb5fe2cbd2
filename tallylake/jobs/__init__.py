"""Lakehouse jobs, organized by layer and built from the generic operators."""
