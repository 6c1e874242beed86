"""Data-quality checks, constraints and audits."""
