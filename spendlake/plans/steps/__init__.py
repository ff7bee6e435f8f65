"""Plans that run a single ingest or reporting step in isolation."""
