"""Analyses across neighbouring locations."""
