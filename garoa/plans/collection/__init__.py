"""Ingestion of observations from the weather service."""
