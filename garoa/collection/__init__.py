"""Jobs that ingest observations from the weather service into the raw zone."""
