"""Analyses of hourly readings."""
