"""Data I/O: export schemas, CSV ingestion and table storage."""
