"""Jobs that ingest raw data into typed, persisted tables."""
