"""Reports on jobs, loads and the API."""
