"""Data sources: the JSON API (live or recorded), relational databases and Parquet folders."""
