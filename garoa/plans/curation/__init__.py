"""Maintenance of the raw zone, the location list and the deduplicated observations."""
