"""Airshed: a PySpark air-quality data warehouse, from API ingestion to compliance reporting."""

__version__ = "0.1.0"
