"""Audit, clean and model the ratings of a large catalog of mobile apps on Spark."""

__version__ = "0.3.0"
