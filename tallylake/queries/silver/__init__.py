"""Queries for cleaned entities, their history and their relationships."""
