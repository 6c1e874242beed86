"""Data sources and sinks: table folders, the warehouse, landed files and the API."""
