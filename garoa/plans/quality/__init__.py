"""Data quality and coverage."""
