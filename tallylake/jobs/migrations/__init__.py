"""Jobs that migrate existing tables to a newer format."""
