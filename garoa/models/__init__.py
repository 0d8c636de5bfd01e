"""Statistical models fitted to the deduplicated observations."""
