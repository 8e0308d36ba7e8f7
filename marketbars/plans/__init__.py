"""Plans: multi-step jobs over the project's tables (ingest, gold layer, analyses)."""
