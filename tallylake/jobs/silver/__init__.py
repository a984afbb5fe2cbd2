"""Transform raw Bronze data into typed, deduplicated and linked Silver entities."""
