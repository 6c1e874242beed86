"""Metrics for the dashboard's tiles and charts, and the air-quality index."""
