"""Bronze ingestion jobs for API, database and archive sources."""
