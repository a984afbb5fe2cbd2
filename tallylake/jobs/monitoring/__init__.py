"""Job and API health reports."""
