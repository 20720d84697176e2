"""Sinks that write results to Parquet tables, publish them in the catalog and export them to databases."""
