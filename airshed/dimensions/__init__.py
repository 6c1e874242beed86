"""Validation and merging of locations, pollutants, sensors and limit rules."""
