"""Validate, score, repair and quarantine large tables with Spark."""

__version__ = "0.1.0"
