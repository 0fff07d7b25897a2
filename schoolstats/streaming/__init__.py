"""Visit reports as a stream: ingestion with per-report outcomes and running counts."""
