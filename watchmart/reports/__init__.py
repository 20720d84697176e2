"""Reports and extracts for dashboards and analysts. Each takes a SparkSession and a data directory."""
