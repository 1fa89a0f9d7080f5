"""Engagement analytics for multi-step message campaigns, on Spark."""

__version__ = "0.1.0"
