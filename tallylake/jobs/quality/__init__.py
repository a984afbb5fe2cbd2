"""Data quality checks whose results are written to the quality log."""
