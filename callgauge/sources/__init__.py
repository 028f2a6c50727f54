"""Table schemas, checkpoint and output directory helpers, and raw file ingestion jobs."""
