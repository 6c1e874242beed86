"""Health monitoring for the data feed and its sensors."""
