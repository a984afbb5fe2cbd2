"""Bronze loads that use recorded responses as the API and the export as the source database."""
