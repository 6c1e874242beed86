"""Ingestion pipeline, from API requests and responses to the current version of each reading."""
