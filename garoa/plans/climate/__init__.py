"""Analyses of daily observations."""
