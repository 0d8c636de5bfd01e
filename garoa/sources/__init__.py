"""Readers and writers for the input tables, the raw zone and the stored tables."""
