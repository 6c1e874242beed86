"""Jobs that modify or inspect a persisted warehouse: create, ingest, transform, test, reset."""
