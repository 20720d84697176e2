"""Audience analytics for a video-streaming service, on Spark."""

__version__ = "0.1.0"
