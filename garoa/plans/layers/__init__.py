"""The bronze, silver and gold tables."""
