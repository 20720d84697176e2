"""Read raw source files, ingest them into bronze tables and register them in the catalog."""
