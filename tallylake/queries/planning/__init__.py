"""Queries for request plans and their checkpoint status."""
