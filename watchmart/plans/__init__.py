"""End-to-end pipelines that orchestrate ingestion, model builds and data-quality checks."""
