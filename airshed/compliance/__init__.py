"""Compliance with legal limits: exceedance counts, verdicts and supporting evidence."""
