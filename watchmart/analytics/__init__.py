"""Analytics built on the data models: engagement over time, households, approximate aggregates and ML models."""
