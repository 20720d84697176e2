"""Data-quality checks and the warehouse assertion suite."""
