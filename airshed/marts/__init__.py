"""Data marts: the measurement fact table, daily statistics and the date dimension."""
