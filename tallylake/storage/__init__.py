"""Lakehouse storage: layers, tables, logs and the payload archive."""
